"""Text as flat arrays: words, spans and rolling hashes of many texts at once.

Arrow hands a task its texts as one buffer of UTF-8 bytes with offsets.  These
helpers work on slices of that buffer with numpy, so no per-character Python
runs.  A slice holds whole texts of about ``SLICE_BYTES`` together, which bounds
the memory of the wide arrays made from it; one longer text is a slice alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[str, np.ndarray] = {}

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole value."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, offsets of each text and the end) of successive groups of texts; null texts are empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + slice_bytes, "right")) - 1)
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def _power(base: int, n: int, name: str) -> np.ndarray:
    if name not in _powers or len(_powers[name]) < n:
        steps = np.full(1 << max(16, (n - 1).bit_length()), base, U)
        steps[0] = 1
        _powers[name] = np.multiply.accumulate(steps)
    return _powers[name][:n]


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span [start, end) of ``symbols``; equal spans have equal hashes anywhere."""
    sums = np.zeros(len(symbols) + 1, U)
    np.cumsum((symbols.astype(U) + U(1)) * _power(_BASE, len(symbols), "up"), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(symbols) + 1, "down")[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words (runs of non-blank bytes), and where each text's words begin in them."""
    blank = BLANK[data]
    edge = np.ones(len(data) + 1, bool)  # a word may begin at, or end before, such a position
    edge[1:-1] = blank[1:] | blank[:-1]
    edge[offsets] = True
    starts, ends = np.flatnonzero(edge[:-1] & ~blank), np.flatnonzero(edge[1:] & ~blank) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, and where each text's words begin in them."""
    starts, ends, firsts = word_spans(data, offsets)
    return span_hashes(LOWER[data], starts, ends), firsts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of every text's runs of ``width`` words; all words of a shorter text make one."""
    words, firsts = word_hashes(data, offsets)
    count = np.diff(firsts)
    starts = np.arange(len(words))
    ends = np.minimum(starts + width, len(words))
    runs = span_hashes(words, starts, ends)
    short = np.flatnonzero((count > 0) & (count < width))
    runs[firsts[:-1][short]] = span_hashes(words, firsts[:-1][short], firsts[1:][short])
    return [np.unique(runs[a : max(b - width + 1, min(a + 1, b))]) for a, b in zip(firsts[:-1], firsts[1:])]
