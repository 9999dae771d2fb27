"""Packing of tokenised documents into training sequences of a fixed length.

A document is its token ids and an end id.  Documents longer than a sequence are
cut into pieces as long as a sequence, of which the first may be shorter.  Every
task packs its share of the pieces by bounded-space online best-fit: a piece goes
to the open sequence that it fills best; at most ``open_bins`` sequences are open, and
when one more is needed the fullest closes.  A bit set, with a bit for each amount of
free space, finds the best sequence in one step.  Within blocks of the stream, longer pieces
come first, so that shorter ones fill what they leave.

An empty or null text is just its end id.  Repeated rows are packed as often as they
occur.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.bpe import byte_characters
from gondola.llm.pretokens import SPLIT_PATTERN, PretokenEncoder

TOKENIZER = "byte_bpe_50k.json"
PIECES_PER_TASK = 50_000


def json_encoder(tokenizer_json: str) -> PretokenEncoder:
    """Encoder for a byte-level BPE tokeniser; strings of special tokens are ordinary text.

    Its ids must follow the order of its merges, so that they can serve as ranks.
    """
    import tiktoken

    model = json.loads(tokenizer_json)["model"]
    merged = [model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokeniser's ids do not follow the order of its merges")
    own = {character: byte for byte, character in enumerate(byte_characters())}
    ranks = {bytes(own[c] for c in token): rank for token, rank in model["vocab"].items()}
    encoding = tiktoken.Encoding("pieces", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return PretokenEncoder(lambda tokens: [encoding.encode_ordinary(t) for t in tokens])


def _cutter(tokenizer_json: str, sequence: int, end_id: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = json_encoder(tokenizer_json)
        for batch in batches:
            at = 0
            for ids, offsets in encoder.encode(batch.column(1)):
                rows = []
                for doc_id, a, b in zip(batch.column(0).slice(at, len(offsets) - 1).to_pylist(), offsets[:-1], offsets[1:]):
                    whole = np.append(ids[a:b], end_id).astype("<u4").tobytes()
                    size = len(whole) // 4
                    ends = range((size - 1) % sequence + 1, size + 1, sequence)
                    for piece, end in enumerate(ends):
                        start = max(0, end - sequence) if piece else 0
                        rows.append((doc_id, piece, start, end - start, whole[4 * start : 4 * end]))
                at += len(offsets) - 1
                types = [batch.column(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids"])

    return cut


def token_pieces(docs: DataFrame, tokenizer: str | None = None, sequence: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of at most ``sequence`` tokens: doc_id, piece, start, length, ids (little-endian unsigned 32 bits)."""
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        cut = _cutter(f.read(), sequence, end_id)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class BestFit:
    """Assigns lengths, one after the other, to sequences of at most ``size`` tokens."""

    def __init__(self, size: int, open_bins: int):
        self.size, self.open_bins, self.open, self.made = size, open_bins, 0, 0
        self.free, self.bins = 0, [[] for _ in range(size + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes ``length`` tokens, and where in it they start."""
        fitting = self.free >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = self._take(room)
        else:
            if self.open == self.open_bins:
                self._take((self.free & -self.free).bit_length() - 1)
            room, number = self.size, self.made
            self.made += 1
        if room > length:
            self.bins[room - length].append(number)
            self.free |= 1 << (room - length)
            self.open += 1
        return number, self.size - room

    def _take(self, room: int) -> int:
        number = self.bins[room].pop()
        self.free ^= (not self.bins[room]) << room
        self.open -= 1
        return number


def _packer(sequence: int, open_bins: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit = BestFit(sequence, open_bins)
        for batch in batches:
            placed = [fit.place(n) for n in batch.column("length").to_pylist()]
            task = batch.column("task").to_numpy()
            numbers = np.array([p[0] for p in placed], np.int64) + (task.astype(np.int64) << 40)
            out = batch.drop_columns(["task"])
            yield pa.record_batch(
                [*out.columns, pa.array(numbers), pa.array([p[1] for p in placed], pa.int64())],
                [*out.schema.names, "sequence_id", "offset"],
            )

    return pack


def pack_pieces(pieces: DataFrame, sequence: int = 2048, open_bins: int = 1000) -> DataFrame:
    """``pieces`` (with ``doc_id``, ``piece`` and ``length``) plus ``sequence_id`` and ``offset``, its place there."""
    total = pieces.count()
    tasks = total // PIECES_PER_TASK + 1
    blocks = total // tasks // (2 * open_bins) + 1
    dealt = (
        pieces.repartition(tasks, "doc_id", "piece")
        .withColumn("task", F.spark_partition_id())
        .sortWithinPartitions(
            F.pmod(F.xxhash64("piece", "doc_id"), F.lit(blocks)), F.desc("length"), "doc_id", "piece"
        )
    )
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return dealt.mapInArrow(_packer(sequence, open_bins), schema)
