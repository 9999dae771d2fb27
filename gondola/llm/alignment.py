"""Alignment of two tokenisers: which tokens of one stand for which tokens of the other.

Both tokenisers encode every text: a byte-level BPE (A) and a sentencepiece model (B).
The tokens of both are intervals of the text's bytes.  Sorted by start, they fall into
groups: a new group begins where a token starts at or after the furthest end so far, that
is, wherever tokens of both end together.  Within a group every A token is linked to every
B token.

The links of the whole corpus tell how often two tokens stand for each other: a pair's
count is the number of documents that hold it linked.  Most links belong to few pairs.  The pairs that make up
more than a fixed share of all links are therefore bounded in number, and each task looks
them up in memory; no other pair is frequent enough to make a join uneven.

A text that is null or empty, or that the tokens do not spell out byte by byte, has no tokens.
Rows that repeat a ``doc_id`` count as documents of their own; other columns play no part.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.bpe import byte_characters
from gondola.llm.packing import TOKENIZER, json_encoder
from gondola.llm.pretokens import PretokenEncoder, gather
from gondola.llm.spans import text_slices
from gondola.llm.tables import staged

PIECE_MODEL = "piece_bpe_32k.model"
PIECE_SPACE = "▁"
SLICE_BYTES = 1 << 19
# At most so many pairs can each hold more than this part of all links; they are broadcast.
FREQUENT_PAIRS = 1 << 18
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<struct<a: int, b: int, links: long>>"


class Tokens:
    """A tokeniser's encoder and the bytes of each of its tokens."""

    def __init__(self, encoder: PretokenEncoder, tokens: list[bytes]):
        self.encoder, self.count = encoder, len(tokens)
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.offsets = np.cumsum([0, *map(len, tokens)])

    def spelled(self, ids: np.ndarray, offsets: np.ndarray, data: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Whether each text's tokens, joined, are its bytes."""
        joined, ends = gather(self.bytes, self.offsets, ids)
        at = ends[offsets]
        if np.array_equal(at, texts) and np.array_equal(joined, data):
            return np.ones(len(texts) - 1, bool)
        return np.array([np.array_equal(joined[a:b], data[c:d]) for a, b, c, d in zip(at[:-1], at[1:], texts[:-1], texts[1:])])


def byte_level_tokens(tokenizer_json: str) -> Tokens:
    own = {character: byte for byte, character in enumerate(byte_characters())}
    vocabulary = json.loads(tokenizer_json)["model"]["vocab"]
    return Tokens(json_encoder(tokenizer_json), [bytes(own[c] for c in token) for token in sorted(vocabulary, key=vocabulary.get)])


def word_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where a text, or a run of spaces and what follows it, starts; no piece reaches over such a place."""
    space = points == 0x20
    starts = space.copy()
    starts[1:] &= ~space[:-1]
    starts[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(starts)


def piece_tokens(model: bytes) -> Tokens:
    """The tokens of a sentencepiece model that adds a space before a text; its texts must start with that space."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    lone_space = [processor.piece_to_id(PIECE_SPACE)]

    def encode_many(words: list[str]) -> list[list[int]]:
        rest = iter(processor.encode([w[1:] for w in words if w != " "], num_threads=1))
        return [lone_space if w == " " else next(rest) for w in words]

    pieces = [(processor.is_byte(i), processor.id_to_piece(i)) for i in range(processor.vocab_size())]
    tokens = [bytes([int(p[3:5], 16)]) if is_byte else p.replace(PIECE_SPACE, " ").encode() for is_byte, p in pieces]
    return Tokens(PretokenEncoder(encode_many, word_starts), tokens)


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A and every B token, from the ends of tokens that fill the same bytes."""
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]]) if len(ends_a) else np.zeros(0, np.int64)
    side = np.repeat([0, 1], [len(ends_a), len(ends_b)])
    order = np.lexsort((side, starts))
    reached = np.maximum.accumulate(np.concatenate([ends_a, ends_b])[order])
    opens = np.zeros(len(order), np.int64)
    opens[1:] = starts[order][1:] >= reached[:-1]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(opens)
    return group[: len(ends_a)], group[len(ends_a) :]


def _written(group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, names: np.ndarray) -> np.ndarray:
    """All tokens in the order of their groups, A before B, each with the mark that follows it."""
    before_b, up_to_a = np.searchsorted(group_b, group_a), np.searchsorted(group_a, group_b, "right")
    last = lambda group: np.append(group[1:] != group[:-1], True)[: len(group)].astype(np.int64)
    marks = np.empty(len(a) + len(b), object)
    marks[np.arange(len(a)) + before_b] = names[last(group_a), a]
    marks[np.arange(len(b)) + up_to_a] = names[2 * last(group_b), b]
    return marks


def linked_pairs(
    text: np.ndarray, group_a: np.ndarray, a: np.ndarray, group_b: np.ndarray, b: np.ndarray, count_a: int, count_b: int
) -> tuple[np.ndarray, ...]:
    """The distinct linked pairs of each text and their links: text, a, b, links; ``text`` is that of each group."""
    # Repeated tokens of a group count once, with their number, so that a long group stays small.
    a_keys, a_times = np.unique(group_a * count_a + a, return_counts=True)
    b_keys, b_times = np.unique(group_b * count_b + b, return_counts=True)
    group = a_keys // count_a
    bounds = np.searchsorted(b_keys // count_b, np.arange(len(text) + 1))
    at, ends = gather(np.arange(len(b_keys)), bounds, group)
    repeats = np.diff(ends)
    keys = (np.repeat(text[group] * count_a + a_keys % count_a, repeats)) * count_b + b_keys[at] % count_b
    pairs, place = np.unique(keys, return_inverse=True)
    links = np.bincount(place, np.repeat(a_times, repeats) * b_times[at], len(pairs)).astype(np.int64)
    return pairs // (count_a * count_b), pairs // count_b % count_a, pairs % count_b, links


def _aligner(tokenizer_json: str, piece_model: bytes):
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        side_a, side_b = byte_level_tokens(tokenizer_json), piece_tokens(piece_model)
        size = max(side_a.count, side_b.count)
        names = np.array([[b"%d%s" % (i, mark) for i in range(size)] for mark in (b",", b"|", b";")], object)
        blank = pa.scalar(" ", pa.large_string())
        for batch in batches:
            texts = batch.column(1).cast(pa.large_string()).fill_null("")
            texts, start = pc.binary_join_element_wise(blank, texts, pa.scalar("", pa.large_string())), 0
            for data, offsets in text_slices(texts, SLICE_BYTES):
                (a, at_a), (b, at_b) = (s.encoder.encode_slice(data, offsets) for s in (side_a, side_b))
                whole = np.diff(offsets) > 1  # more than the added space
                whole &= side_a.spelled(a, at_a, data, offsets) & side_b.spelled(b, at_b, data, offsets)
                n_a, n_b = np.diff(at_a), np.diff(at_b)
                a, b = a[np.repeat(whole, n_a)], b[np.repeat(whole, n_b)]
                n_a, n_b = n_a * whole, n_b * whole
                group_a, group_b = coalesce(*(np.cumsum(np.diff(s.offsets)[ids]) for s, ids in ((side_a, a), (side_b, b))))
                text_a = np.repeat(np.arange(len(whole)), n_a)
                text = text_a[np.searchsorted(group_a, np.arange(group_a[-1] + 1))] if len(a) else text_a
                marks = _written(group_a, a, group_b, b, names)
                ends = np.cumsum(n_a + n_b)
                groups = [b"".join(marks[e - n : e].tolist())[:-1] for n, e in zip(n_a + n_b, ends)]
                of, pair_a, pair_b, links = linked_pairs(text, group_a, a, group_b, b, side_a.count, side_b.count)
                fields = [pa.array(pair_a, pa.int32()), pa.array(pair_b, pa.int32()), pa.array(links)]
                bounds = pa.array(np.searchsorted(of, np.arange(len(whole) + 1)), pa.int32())
                columns = {
                    "doc_id": batch.column(0).slice(start, len(whole)),
                    "n_a": n_a,
                    "n_b": n_b,
                    "n_groups": np.bincount(text, minlength=len(whole)),
                    "groups": pa.array(groups, pa.binary()).cast(pa.string()),
                    "pairs": pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(fields, ["a", "b", "links"])),
                }
                yield pa.RecordBatch.from_pydict(columns)
                start += len(whole)

    return align


def align_tokens(docs: DataFrame, tokenizer: str | None = None, piece_model: str | None = None) -> DataFrame:
    """Every text's aligned tokens: doc_id, n_a, n_b, n_groups, groups and pairs.

    ``groups`` writes each group's ids as ``a1,a2|b1``, with ``;`` between groups; ``pairs`` holds the
    distinct linked pairs with their number of links in the text.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    with open(tokenizer or os.path.join(folder, TOKENIZER), encoding="utf-8") as f, open(piece_model or os.path.join(folder, PIECE_MODEL), "rb") as g:
        align = _aligner(f.read(), g.read())
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """How many documents hold each pair linked: a, b, documents, and whether that is the most for ``a``."""
    counts = staged(aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")), "pair-counts")
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_pair_counts(aligned: DataFrame) -> DataFrame:
    """``aligned`` with n_links, n_best (links to the B token that its A token meets in most documents) and count_sum."""
    aligned = staged(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = staged(pair_counts(aligned), "ranked-pairs")
    share = (counts.agg(F.sum("documents")).first()[0] or 0) / FREQUENT_PAIRS
    frequent = F.broadcast(counts.where(F.col("documents") > share))
    links = aligned.select("_row", F.inline("pairs"))
    found = links.join(frequent, ["a", "b"]).unionByName(
        links.join(frequent, ["a", "b"], "left_anti").join(counts.where(F.col("documents") <= share), ["a", "b"])
    )
    sums = found.groupBy("_row").agg(
        F.sum("links").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"),
        F.sum(F.col("links") * F.col("documents")).alias("count_sum"),
    )
    return aligned.join(sums, "_row", "left").drop("_row").fillna(0, ["n_links", "n_best", "count_sum"])
