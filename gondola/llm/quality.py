"""Quality scores from document statistics.

Simple statistics of a text (lengths, shares of kinds of characters, repetition) go
through random Fourier features, which approximate a Gaussian kernel, into a ridge
regression.  Every partition sums its part of the normal equations, so training reads
all labelled rows without gathering them.  Isotonic regression on the binned raw scores
then turns them into probabilities.

Null and empty texts are scored from statistics of zero.  Labels, languages and sources
are never inputs.  Without labels, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from gondola.llm.samples import held_out
from gondola.llm.spans import LOWER, U, mix, span_hashes, text_slices, word_spans
from gondola.llm.tables import staged

FEATURES = 256
BANDWIDTH = 3.0
BINS = 1000
KINDS = {  # shares of these bytes are statistics
    "upper": range(65, 91),
    "digits": range(48, 58),
    "stops": b".,;:",
    "marks": b"!?",
    "symbols": b"#$%&*+/<=>@\\^_`{|}~[]()",
    "lines": b"\n",
    "blanks": b" \t",
    "accents": range(0xC0, 0x100),
}
STATISTICS = 7 + len(KINDS)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of ``STATISTICS`` numbers for each text."""
    starts, ends, firsts = word_spans(data, offsets)
    size, words = np.diff(offsets), np.diff(firsts)
    text = np.repeat(np.arange(len(size)), words)
    share = lambda sums, of: sums / np.maximum(1, of)
    columns = [np.log1p(size), np.log1p(words), share(np.bincount(text, ends - starts, len(size)), words)]
    columns.append(np.sqrt(share(np.bincount(text, (ends - starts) ** 2, len(size)), words)))
    for kind in KINDS.values():
        is_kind = np.zeros(256, bool)
        is_kind[list(kind)] = True
        columns.append(np.sqrt(share(np.diff(np.append(0, np.cumsum(is_kind[data]))[offsets]), size)))
    hashes = span_hashes(LOWER[data], starts, ends)
    codes, _ = pd.factorize(mix(hashes + text.astype(U)))
    counts = np.bincount(codes)
    owner = np.zeros(len(counts), np.int64)
    owner[codes] = text
    columns.append(share(np.bincount(owner, minlength=len(size)), np.sqrt(np.maximum(1, words))) / np.sqrt(np.maximum(1, words)))
    columns.append(np.sqrt(share(np.bincount(owner, counts.astype(float) ** 2, len(size)), words**2)))
    same = np.append(False, hashes[1:] == hashes[:-1]) & np.append(False, text[1:] == text[:-1]) if len(text) else text.astype(bool)
    columns.append(np.sqrt(share(np.bincount(text, same, len(size)), words)))
    return np.stack(columns, axis=1)


@F.arrow_udf(ArrayType(DoubleType()))
def statistics(texts: pa.Array) -> pa.Array:
    rows = np.concatenate([np.zeros((0, STATISTICS)), *(text_statistics(*s) for s in text_slices(texts))])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * STATISTICS, pa.int32()), pa.array(rows.ravel()))


class FourierFeatures:
    """cos(w x + b) of standardised statistics, with random w and b, and a constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.turn = random.normal(0, 1 / BANDWIDTH, (STATISTICS, FEATURES))
        self.shift = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, lists: pa.Array) -> np.ndarray:
        x = np.clip((lists.flatten().to_numpy().reshape(-1, STATISTICS) - self.mean) / self.spread, -8, 8)
        return np.hstack([np.cos(x @ self.turn + self.shift) * np.sqrt(2 / FEATURES), np.ones((len(x), 1))])


def _equations(features: FourierFeatures):
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = features(batch.column("statistics"))
                total += x.T @ np.column_stack([x, batch.column("label").to_numpy()])
        cells = pa.FixedSizeListArray.from_arrays(pa.array(total.ravel()), FEATURES + 2).cast(pa.list_(pa.float64()))
        yield pa.record_batch([pa.array(range(FEATURES + 1), pa.int32()), cells], ["row", "cells"])

    return sums


def _add_rows(group: pa.Table) -> pa.Table:
    cells = np.sum([np.array(c) for c in group["cells"].to_pylist()], axis=0)
    return pa.table({"row": group["row"].slice(0, 1), "cells": pa.array([cells], pa.list_(pa.float64()))})


def isotonic(total: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """The non-decreasing shares closest to ``positive / total``, by pooling neighbours that violate the order."""
    blocks: list[list[float]] = []
    for n, p in zip(total.tolist(), positive.tolist()):
        blocks.append([n, p, 1])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][0] >= blocks[-1][1] * blocks[-2][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return np.repeat([p / n for n, p, _ in blocks], [int(k) for *_, k in blocks])


def _bins(raw: np.ndarray) -> np.ndarray:
    return np.clip(np.floor((raw + 0.5) * (BINS / 2)), 0, BINS - 1)


def fit(known: DataFrame, ridge: float = 1e-3) -> Callable[[pa.Array], np.ndarray]:
    """Learn from ``statistics`` and ``label`` (0 or 1) a function from statistics to probabilities."""
    moments = known.select(
        *[f(F.get("statistics", F.lit(i))).alias(f"{f.__name__}{i}") for f in (F.avg, F.stddev_pop) for i in range(STATISTICS)]
    ).first()
    if moments[0] is None:
        return lambda lists: np.full(len(lists), 0.5)
    features = FourierFeatures(np.array(moments[:STATISTICS]), np.array(moments[STATISTICS:]))
    parts = known.mapInArrow(_equations(features), "row int, cells array<double>")
    rows = parts.groupBy("row").applyInArrow(_add_rows, "row int, cells array<double>").collect()
    system = np.array([r["cells"] for r in sorted(rows)])
    n = system[-1, -2]
    weights = np.linalg.solve(system[:, :-1] + ridge * n / FEATURES * np.eye(FEATURES + 1), system[:, -1])
    bin_of = lambda lists: _bins(features(lists) @ weights)
    binned = F.arrow_udf(lambda lists: pa.array(bin_of(lists)), "double")("statistics")
    counts = known.groupBy(binned.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("good"))
    bins, total, good = np.array(sorted(map(tuple, counts.collect())), float).T
    shares = isotonic(total, good)
    return lambda lists: np.interp(bin_of(lists), bins, shares)


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fold: int = 0, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, held_out, score (1: good), predicted; learns from rows that are not held out."""
    table = staged(docs.select("doc_id", statistics("text").alias("statistics")), "text-statistics")
    known = labels.where(~held_out(folds, fold) & F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("label"))
    probability = fit(table.join(known, "doc_id").select("statistics", "label"))
    score = F.arrow_udf(lambda lists: pa.array(probability(lists)), "double")
    scored = table.select("doc_id", held_out(folds, fold).alias("held_out"), score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents predicted to be of low quality."""
    rejected = staged(score_quality(docs, labels).where("predicted = 0").select("doc_id"), "low-quality")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)
