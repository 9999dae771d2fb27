"""Removal of passages that documents repeat from one another or within themselves.

Each text is cut into variable chunks at the words before which a gear rolling hash of
the last bytes is the least among some window of neighbouring words.  Cuts depend on the
nearby text alone, so a copied passage is cut alike wherever it stands, whatever was
inserted before it.  Every run of chunks with at least ``min_words`` words is kept where it
first stands in the document with the least ``doc_id`` that has it, and cut out of all other
places, but for those that overlap the kept one.

Every window holds a cut, so no chunk is longer than a window, and with 20 words to a run
every passage of 50 words or more holds a run that all its copies share.  Cuts rarely
fall on a passage's own ends, so some words at either end stay.

Null texts become empty.  Rows that repeat a ``doc_id`` and its text count as one document
and are cut alike; rows without one stay whole.  Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.llm.spans import U, mix, span_hashes, text_slices, word_spans
from gondola.llm.tables import packed, staged, text_or_empty, unpacked

GEAR = mix(np.arange(256, dtype=U) + U(0x6EA2))
WINDOW = 16
TEXT_END = (1 << 31) - 1


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Rolling hash of the ``WINDOW`` bytes that end at each position, by doubling windows."""
    rolled, width = GEAR[data], 1
    while width < WINDOW:
        earlier = rolled[:-width] << U(width)
        rolled = rolled.copy()
        rolled[width:] += earlier
        width *= 2
    return rolled


def window_minima(values: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Whether each value is the least of some ``width`` neighbours that all belong to one text."""
    count = max(len(values) - width + 1, 0)
    least = reduce(np.minimum, (values[i : i + count] for i in range(width)))
    least = np.where(text[:count] == text[width - 1 :], least, U(0))
    highest = np.zeros_like(values)
    for i in range(width):
        np.maximum(highest[i : i + count], least, out=highest[i : i + count])
    return values == highest


def chunk_runs(data: np.ndarray, offsets: np.ndarray, chunk_words: int, min_words: int) -> tuple[np.ndarray, ...]:
    """Runs of chunks with at least ``min_words`` words: text number, first byte, end byte in the text, and two digests."""
    starts, ends, firsts = word_spans(data, offsets)
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    before = np.append(0, ends[:-1])
    inside = before - offsets[text] >= WINDOW  # the hashed bytes must lie within the text
    hashes = np.where(inside, gear_hashes(data)[before - 1], ~U(0))
    # Of random values, 2 in width + 1 are the least of a window.
    cut = inside & window_minima(hashes, text, 2 * chunk_words - 1)
    cut[firsts[:-1][np.diff(firsts) > 0]] = True
    opens = np.flatnonzero(cut)
    bounds = np.append(opens, len(starts))
    closes = bounds[np.searchsorted(bounds, np.minimum(opens + min_words, len(starts)))]
    own = text[opens]
    # A text's last run ends with the text.
    whole = opens + min_words <= firsts[own + 1]
    opens, closes, own = opens[whole], np.minimum(closes, firsts[own + 1])[whole], own[whole]
    words = span_hashes(data, starts, ends)
    stop = np.append(starts, 0)[closes]
    at_end = closes == firsts[own + 1]
    stop[at_end] = offsets[own + 1][at_end]
    # Two independent digests: with very many runs, chance makes one alone equal for different texts.
    digests = (span_hashes(w, opens, closes).view(np.int64) for w in (words, mix(words ^ U(0x5EC0))))
    return own, starts[opens] - offsets[own], stop - offsets[own], *digests


def repeats_in_text(own: np.ndarray, first: np.ndarray, end: np.ndarray, digest: np.ndarray) -> np.ndarray:
    """Whether each run stands earlier in its text too, and does not overlap the first such place."""
    _, earliest, group = np.unique(mix(own.astype(U)) ^ digest.view(U), return_index=True, return_inverse=True)
    return first >= end[earliest][group]


def _runs(chunk_words: int, min_words: int):
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_slices(batch.column(1)):
                own, first, end, digest, check = chunk_runs(data, offsets, chunk_words, min_words)
                ids = batch.column(0).slice(at).take(pa.array(own))
                again = repeats_in_text(own, first, end, digest)
                columns = {"doc_id": ids, "first": first, "end": end, "digest": digest, "check": check, "again": again}
                yield pa.RecordBatch.from_pydict(columns)
                at += len(offsets) - 1

    return runs


def _parts(text: Column, kept: Column) -> Column:
    """The bytes of ``text`` that lie in its ``kept`` spans, joined."""
    part = lambda data, k: F.substring(data, k["start"] + 1, k["stop"] - k["start"]).cast("string")
    # As the only element of an array, the text is read from its row once, not once for each part.
    return F.transform(F.array(text.cast("binary")), lambda data: F.array_join(F.transform(kept, lambda k: part(data, k)), ""))[0]


def unrepeated_parts(docs: DataFrame, chunk_words: int, min_words: int) -> DataFrame:
    """For each document that loses passages, the byte spans it keeps: doc_id, kept."""
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = texts.mapInArrow(_runs(chunk_words, min_words), "doc_id long, first long, end long, digest long, check long, again boolean")
    repeated = (
        runs.groupBy("digest", "check")
        .agg(F.min("doc_id").alias("keeper"), F.max("doc_id").alias("last"), F.max("again").alias("again"))
        .where("keeper < last or again")
        .select("digest", "check", "keeper")
    )
    cuts = (
        runs.join(staged(repeated, "repeated-runs"), ["digest", "check"])
        .where("doc_id != keeper or again")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("first", "end"))).cast("array<struct<first:int,end:int>>").alias("cuts"))
    )
    # Of two runs of a text, the later one never ends first, so the kept parts lie between neighbours.
    between = cuts.select(
        "doc_id",
        F.concat(F.array(F.lit(0)), F.col("cuts.end")).alias("start"),
        F.concat(F.col("cuts.first"), F.array(F.lit(TEXT_END))).alias("stop"),
    )
    return between.select("doc_id", F.filter(F.arrays_zip("start", "stop"), lambda k: k["start"] < k["stop"]).alias("kept"))


def drop_repeated_passages(docs: DataFrame, chunk_words: int = 5, min_words: int = 20) -> DataFrame:
    """``docs`` with every repeated passage left in one place only."""
    kept = staged(unrepeated_parts(docs, chunk_words, min_words), "unrepeated-parts").withColumnsRenamed({"doc_id": "_of", "kept": "_kept"})
    joined = packed(docs).join(kept, F.col("_id") == F.col("_of"), "left")
    parts = _parts(F.col("_row.text"), F.col("_kept"))
    return unpacked(joined, docs.columns, F.when(F.col("_kept").isNull(), text_or_empty("_row.text")).otherwise(parts))
