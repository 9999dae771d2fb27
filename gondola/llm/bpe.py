"""Byte-level BPE encoding and decoding with a ready vocabulary.

The vocabulary (a file of base64 tokens and ranks) becomes a sentencepiece BPE
model without any training: each token's bytes are written as printable
characters, its score is its negative rank, so the lowest rank merges first, and
normalisation is switched off.  Pre-tokens are encoded one by one; a pre-token that
is in the vocabulary is its own id.  Decoding maps ids back to bytes.

Null texts give no ids, like empty ones; no ids decode to no bytes.
"""

from __future__ import annotations

import base64
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from gondola.llm.pretokens import PretokenEncoder, gather

VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(path: str) -> list[bytes]:
    """The tokens of a rank file, by rank."""
    with open(path, "rb") as f:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, f)}
    return [ranks[i] for i in range(len(ranks))]


def byte_characters() -> list[str]:
    """A printable character for every byte: itself if printable, else one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose ids are the tokens' ranks; the id after them is unknown."""
    from sentencepiece import sentencepiece_model_pb2 as proto

    characters = byte_characters()
    model = proto.ModelProto()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece="".join(characters[b] for b in token), score=-rank)
    model.pieces.add(piece="", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    spec = model.trainer_spec
    spec.model_type, spec.vocab_size = proto.TrainerSpec.BPE, len(model.pieces)
    spec.unk_id, spec.bos_id, spec.eos_id, spec.pad_id = len(tokens), -1, -1, -1
    spec.unk_piece = ""
    plain = model.normalizer_spec
    plain.name, plain.add_dummy_prefix, plain.remove_extra_whitespaces, plain.escape_whitespaces = "identity", False, False, False
    return model.SerializeToString()


def pretoken_encoder(tokens: list[bytes]) -> PretokenEncoder:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
    ranks = {token: rank for rank, token in enumerate(tokens)}
    written = str.maketrans(dict(enumerate(byte_characters())))

    def encode_many(pretokens: list[str]) -> list[list[int]]:
        raw = [p.encode() for p in pretokens]
        whole = [ranks.get(r) for r in raw]
        parts = iter(processor.encode([r.decode("latin-1").translate(written) for r, w in zip(raw, whole) if w is None], num_threads=1))
        return [next(parts) if w is None else [w] for w in whole]

    return PretokenEncoder(encode_many)


class ByteBpe:
    """Spark columns that encode texts to ids and decode ids to bytes.

    The vocabulary file is read once, by the driver, and travels with the tasks.
    """

    def __init__(self, path: str | None = None):
        self.tokens = read_vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))

    def encode(self, text: Column | str) -> Column:
        tokens, made = self.tokens, []

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            if not made:
                made.append(pretoken_encoder(tokens))
            parts = list(made[0].encode(texts))
            counts = np.concatenate([np.zeros(1, np.int64), *(np.diff(offsets) for _, offsets in parts)])
            flat = np.concatenate([np.zeros(0, np.int32), *(ids for ids, _ in parts)])
            return pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(flat))

        return encode(text)

    def decode(self, ids: Column | str) -> Column:
        table = np.frombuffer(b"".join(self.tokens), np.uint8)
        offsets = np.cumsum([0, *map(len, self.tokens)])

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            flat = lists.flatten().to_numpy(zero_copy_only=False)
            out, start = [], 0
            for end in np.cumsum(counts):
                data, _ = gather(table, offsets, flat[start:end])
                out.append(data.tobytes())
                start = end
            return pa.array(out, pa.binary())

        return decode(ids)
