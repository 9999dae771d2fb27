"""Fingerprints that stay alike where texts are alike, by locally consistent parsing.

A text is parsed in levels.  At each level deterministic coin tossing compares
neighbouring names bit by bit until few distinct labels are left, and a phrase begins
at every local minimum of the labels.  A phrase's name is a hash of the names in it.
Cuts depend on a few neighbours only, so equal passages get the same phrase names, but
for those at their ends, at whatever offset they stand.

The fingerprint holds the least names of the phrases of some levels, in hex.  The
likeness of two fingerprints estimates the share of phrases that both texts have, exactly
for short texts.  An empty or null text has an empty fingerprint, which is like no other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.spans import U, mix, span_hashes, text_slices

LEVELS = (2, 3)
NAMES = 64


def coin_toss(names: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels 2k + bit k of each name, where k is the lowest bit in which it differs from the one before."""
    before = np.empty_like(names)
    before[1:] = names[:-1]
    before[first] = ~names[first]
    differs = names ^ before
    lowest = differs & (~differs + names.dtype.type(1))
    k = np.bitwise_count(lowest - names.dtype.type(1))
    return (2 * k + ((names & lowest) != 0)).astype(np.uint8)


def next_level(names: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrase names of several texts, whose first names are at ``first``; also the texts' first phrases."""
    # A run of equal names becomes one name, so that neighbours differ.
    keep = np.ones(len(names), bool)
    keep[1:] = names[1:] != names[:-1]
    keep[first] = True
    at = np.flatnonzero(keep)
    length = np.diff(at, append=len(names)).astype(U)
    names, first = np.where(length > 1, mix(names[at].astype(U) + length), names[at].astype(U)), np.searchsorted(at, first)
    labels = names
    for _ in range(3):
        labels = coin_toss(labels, first)
    low = np.ones(len(labels), bool)
    low[1:] = labels[1:] < labels[:-1]
    before_next = labels[:-1] < labels[1:]
    before_next[first[1:] - 1] = True  # the next label belongs to another text
    low[:-1] &= before_next
    low[first] = True
    starts = np.flatnonzero(low)
    return span_hashes(names, starts, np.append(starts[1:], len(names))), np.searchsorted(starts, first)


def fingerprints(texts: pa.Array) -> list[np.ndarray]:
    """The sorted least phrase names of each text."""
    out = []
    for data, offsets in text_slices(texts):
        filled = np.flatnonzero(np.diff(offsets))
        names, first = data, offsets[filled]
        levels = []
        for level in range(1, max(LEVELS) + 1 if len(filled) else 0):
            names, first = next_level(names, first)
            if level in LEVELS:
                levels.append(((names >> U(32)).astype(np.uint32), np.append(first, len(names))))
        sketches = [np.zeros(0, np.uint32)] * (len(offsets) - 1)
        for i, text in enumerate(filled):
            sketches[text] = np.unique(np.concatenate([n[f[i] : f[i + 1]] for n, f in levels]))[:NAMES]
        out += sketches
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of names in both of two fingerprints, among those that neither may have left out."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    limit = min(x[-1] if len(x) == NAMES else 0xFFFFFFFF for x in (a, b))
    a, b = a[a <= limit], b[b <= limit]
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def _dealer(cuts: np.ndarray, firsts: dict[int, int]):
    """Send each document to its range of ids, and the first of a range also to the range before."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shrink = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            texts = [shrink.compress(t.as_buffer() or b"") for t in batch.column(1)]
            lent = [i for i, doc_id in enumerate(ids.tolist()) if doc_id in firsts]
            rows = np.append(np.arange(len(ids)), np.array(lent, np.int64))
            ranges = np.append(np.searchsorted(cuts, ids, "right"), np.array([firsts[ids[i]] for i in lent], np.int64))
            yield pa.record_batch(
                [pa.array(ranges), pa.array(np.arange(len(rows)) >= len(ids)), pa.array(ids[rows]), pa.array([texts[i] for i in rows], pa.binary())],
                ["range", "lent", "doc_id", "text"],
            )

    return deal


def in_order(docs: DataFrame) -> DataFrame:
    """Texts dealt to tasks by ranges of ``doc_id`` and sorted; after each range comes the next one's first text, lent.

    The driver sees one id per range only.  Texts are compressed for the shuffle.
    """
    spark = docs.sparkSession
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = texts.approxQuantile("doc_id", [i / tasks for i in range(1, tasks)], 0.2 / tasks)
    cuts = np.unique(np.array(quantiles, np.int64))
    number = F.arrow_udf(lambda ids: pa.array(np.searchsorted(cuts, ids.to_numpy(), "right")), "long")
    rows = texts.groupBy(number("doc_id").alias("range")).agg(F.min("doc_id").alias("first")).orderBy("range").collect()
    firsts = {row["first"]: rows[i - 1]["range"] for i, row in enumerate(rows)}
    dealt = texts.mapInArrow(_dealer(cuts, firsts), "range long, lent boolean, doc_id long, text binary")
    return dealt.repartition(tasks, "range").sortWithinPartitions("range", "lent", "doc_id", "text")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    expand = zstandard.ZstdDecompressor()
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    held: list[tuple] = []
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            texts = [expand.decompress(t.as_buffer()).decode() for t in part.column("text")]
            prints = fingerprints(pa.array(texts, pa.string()))
            held += zip(part.column("doc_id").to_pylist(), part.column("lent").to_pylist(), texts, prints)
            pairs = [(a, b) for a, b in zip(held, held[1:]) if not a[1]]
            edits = [a[2][: len(a[2]) - len(a[2]) // 4] + b[2][: len(a[2]) // 4] for a, b in pairs]
            rows = [
                (a[0], len(a[2]), hashlib.sha256(text.encode()).hexdigest(), written(a[3]), written(edited), likeness(a[3], edited), likeness(a[3], b[3]))
                for (a, b), text, edited in zip(pairs, edits, fingerprints(pa.array(edits, pa.string())))
            ]
            held = held[-1:]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def written(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and the text with its last quarter replaced by the start of the next document.

    The next document is that with the next larger ``doc_id``; the first follows the last.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness to the edited text and to
    the next document).  Rows without ``doc_id`` are left out; rows that repeat one follow each other by text.
    """
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return in_order(docs).mapInArrow(_compare, schema)
