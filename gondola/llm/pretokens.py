"""Byte-level BPE over many texts at once.

Byte-level tokenisers first split a text into pre-tokens (a word with its leading
space, a number, punctuation, white space) and encode each by itself.  Here numpy
finds the pre-tokens of a whole slice of texts, equal ones are encoded once, and
their ids are copied to every place.  ``SPLIT_PATTERN`` states the rule that
``pretoken_starts`` follows.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex

from gondola.llm.spans import span_hashes, text_slices

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER, LETTER, NUMBER, BLANK = range(4)
SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")
CACHE_TOKENS = 200_000
CACHE_LENGTH = 200  # longer pre-tokens are encoded anew each time


@cache
def character_classes() -> np.ndarray:
    """Class of every code point."""
    table = np.zeros(0x110000, np.uint8)
    for first, end in ((0, 0xD800), (0xE000, 0x110000)):
        characters = "".join(map(chr, range(first, end)))
        for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\p{White_Space}+")):
            for m in regex.finditer(pattern, characters):
                table[first + m.start() : first + m.end()] = kind
    return table


def pretoken_starts(points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in the code points of several texts; each text starts at its offset."""
    size = len(points)
    kind = character_classes()[points]
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    last = first[1:]
    first = first[:-1]
    blank, space = kind == BLANK, points == 0x20
    before = np.roll(kind, 1)
    after_blank, after_space = np.roll(blank, 1) & ~first, np.roll(space, 1) & ~first
    before_word = ~np.roll(blank, -1) & ~last
    # The last blank before a word stands alone or leads the word; earlier ones form one token.
    starts = np.where(blank, before_word | ~after_blank, np.where(after_blank, ~after_space, kind != before)) | first
    for i in np.flatnonzero((points == 0x27) & starts):
        end = offsets[np.searchsorted(offsets, i, "right")]
        tail = "".join(map(chr, points[i + 1 : min(i + 3, end)]))
        for suffix in SUFFIXES:
            if tail.startswith(suffix):
                starts[i + 1] = False
                if i + 1 + len(suffix) < size:
                    starts[i + 1 + len(suffix)] = starts[i + 1 + len(suffix)] or not blank[i + 1 + len(suffix)]
                break
    return np.flatnonzero(starts)


def gather(flat: np.ndarray, offsets: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the rows ``wanted`` of a ragged array; also where each starts in the result, and its end."""
    sizes = np.diff(offsets)[wanted]
    ends = np.zeros(len(wanted) + 1, np.int64)
    np.cumsum(sizes, out=ends[1:])
    return flat[np.repeat(offsets[:-1][wanted] - ends[:-1], sizes) + np.arange(ends[-1])], ends


def distinct_spans(text: str, points: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for every span's content, and the first span of each number; the spans fill the text."""

    def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, distinct = pd.factorize(values)
        first = np.zeros(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        return codes, first

    offsets = np.append(starts, len(points))
    codes, first = numbered(span_hashes(points, starts, offsets[1:]))
    # Equal hashes only suggest equal content: putting each number's first span in its places must give the text.
    copied, ends = gather(points, offsets, first[codes])
    if np.array_equal(ends, offsets) and np.array_equal(copied, points):
        return codes, first
    return numbered(np.array([text[a:b] for a, b in zip(starts.tolist(), offsets[1:].tolist())], object))


class PretokenEncoder:
    """Encodes texts with ``encode_many``, which gives the ids of each of a list of pre-tokens.

    ``find_starts`` says where pre-tokens start.  Ids of recent pre-tokens are kept in two
    generations of bounded size.
    """

    def __init__(
        self,
        encode_many: Callable[[list[str]], list[list[int]]],
        find_starts: Callable[[np.ndarray, np.ndarray], np.ndarray] = pretoken_starts,
    ):
        self.encode_many, self.find_starts = encode_many, find_starts
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, pretokens: list[str]) -> list[bytes]:
        found = [*map(self.recent.get, pretokens)]
        for i in [i for i, ids in enumerate(found) if ids is None]:
            found[i] = self.older.get(pretokens[i])
        new = [i for i, ids in enumerate(found) if ids is None]
        for i, ids in zip(new, self.encode_many([pretokens[i] for i in new])):
            found[i] = array("i", ids).tobytes()
            if len(pretokens[i]) <= CACHE_LENGTH:
                self.recent[pretokens[i]] = found[i]
        if len(self.recent) > CACHE_TOKENS:
            self.recent, self.older = {}, self.recent
        return found

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, offsets of each text's ids and the end) of successive groups of texts."""
        for data, byte_offsets in text_slices(texts):
            yield self.encode_slice(data, byte_offsets)

    def encode_slice(self, data: np.ndarray, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets of each text's ids and the end) of texts that lie one after the other in ``data``."""
        text = data.tobytes().decode()
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        # Bytes that continue a character are no code point of their own.
        offsets = np.append(0, np.cumsum((data & 0xC0) != 0x80))[byte_offsets]
        if not len(points):
            return np.zeros(0, np.int32), offsets
        starts = self.find_starts(points, offsets)
        codes, first = distinct_spans(text, points, starts)
        ends = np.append(starts[1:], len(points))
        ids = self._ids([text[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat, token_ends = gather(np.frombuffer(b"".join(ids), np.int32), np.append(0, np.cumsum(sizes)), codes)
        return flat, token_ends[np.searchsorted(starts, offsets)]
