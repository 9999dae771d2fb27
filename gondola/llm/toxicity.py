"""Toxicity scores from embeddings of character n-grams.

A word's vector is the average of its n-grams' embeddings, a document's the average
of its words' vectors, and a linear softmax on it gives the score.  Embeddings and
softmax are trained together in numpy.  Misspelt words share most n-grams with the words
they come from, so they score alike without having been seen.

Training takes a bounded sample of labelled rows: at most ``per_class`` toxic ones and as
many others, in the order of a hash of ``doc_id``.  Only their n-gram weights reach the
driver, and only n-grams clearly more frequent in one class are learnt from.  For scoring, embeddings and softmax collapse to one number per n-gram.

Null and empty texts score as a document without evidence.  Labels, languages and
sources are never inputs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.pretokens import gather
from gondola.llm.samples import held_out
from gondola.llm.spans import LOWER, U, span_hashes, text_slices, word_spans
from gondola.llm.tables import staged

BUCKETS = 1 << 18
GRAMS = (3, 4, 5)
SCALE = 100  # toxic words are few, so averages are small


def word_grams(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each word with a blank on both sides, and the word each belongs to."""
    sizes = ends - starts + 2
    firsts = np.append(0, np.cumsum(sizes))
    word = np.repeat(np.arange(len(starts)), sizes)
    place = np.arange(firsts[-1]) - firsts[word]
    inner = (place > 0) & (place < sizes[word] - 1)
    padded = np.full(firsts[-1], 0x20, np.uint8)
    padded[inner] = data[(starts[word] + place - 1)[inner]]
    left = sizes[word] - place
    buckets, owners = [], []
    for n in GRAMS:
        at = np.flatnonzero(left >= n)
        buckets.append((span_hashes(padded, at, at + n) >> U(64 - 18)).astype(np.int64))
        owners.append(word[at])
    return np.concatenate(buckets), np.concatenate(owners)


def distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each word's number among the distinct words, where texts' words begin, and n-gram buckets with their distinct word."""
    data = LOWER[data]
    starts, ends, firsts = word_spans(data, offsets)
    codes, keys = pd.factorize(span_hashes(data, starts, ends))
    example = np.zeros(len(keys), np.int64)
    example[codes] = np.arange(len(codes))
    return codes, firsts, *word_grams(data, starts[example], ends[example])


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weight of every n-gram bucket in each document; a document's weights sum to one."""
    for batch in batches:
        rows = []
        for data, offsets in text_slices(batch.column(1), 1):  # one text at a time
            codes, _, buckets, owners = distinct_words(data, offsets)
            share = np.bincount(codes) / max(1, len(codes)) / np.maximum(1, np.bincount(owners, minlength=codes.max(initial=-1) + 1))
            found, place = np.unique(buckets, return_inverse=True)
            rows.append((found, np.bincount(place, share[owners]) if len(found) else np.zeros(0)))
        columns = [pa.array([r[0] for r in rows], pa.list_(pa.int32())), pa.array([r[1] for r in rows], pa.list_(pa.float32()))]
        yield pa.record_batch([batch.column(0), *columns], ["label", "buckets", "weights"])


def telling(labels: np.ndarray, row: np.ndarray, buckets: np.ndarray, least: float = 20.0) -> np.ndarray:
    """Buckets found in one class clearly more often than in the other, by a chi-squared test."""
    toxic, n = labels == 1, len(labels)
    inside, seen = np.bincount(buckets[toxic[row]], minlength=BUCKETS), np.bincount(buckets, minlength=BUCKETS)
    expected = seen * toxic.mean()
    spread = expected * (1 - toxic.mean()) * (1 - seen / n)
    return np.divide((inside - expected) ** 2, spread, out=np.zeros(BUCKETS), where=spread > 0) >= least


def train(
    labels: np.ndarray, counts: np.ndarray, buckets: np.ndarray, weights: np.ndarray, size: int = 8, steps: int = 200, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Fit embeddings and softmax by Adam on bags given row after row, each with ``counts`` buckets.

    N-grams about as frequent in both classes are left at zero.  Returns the log-odds that each bucket adds per
    unit of weight, and those of a text without any.
    """
    if not len(labels):
        return np.zeros(BUCKETS, np.float32), 0.0
    row = np.repeat(np.arange(len(labels)), counts)
    use = telling(labels, row, buckets)[buckets]
    row, weight = row[use], SCALE * weights[use, None].astype(np.float32)
    found, column = np.unique(buckets[use], return_inverse=True)
    table = np.zeros(BUCKETS, np.float32)
    if not len(found):
        return table, float(np.log((np.sum(labels == 1) + 1) / (np.sum(labels == 0) + 1)))
    by_row = np.flatnonzero(np.diff(row, prepend=-1))
    order = np.argsort(column, kind="stable")
    by_column = np.flatnonzero(np.diff(column[order], prepend=-1))
    target = np.eye(2, dtype=np.float32)[labels]
    random = np.random.default_rng(0)
    parts = [random.normal(0, 0.1, shape).astype(np.float32) for shape in ((len(found), size), (size, 2), (2,))]
    means, squares = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    for step in range(1, steps + 1):
        vectors, linear, bias = parts
        hidden = np.zeros((len(labels), size), np.float32)
        hidden[row[by_row]] = np.add.reduceat(vectors[column] * weight, by_row)
        scores = hidden @ linear + bias
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (odds / odds.sum(axis=1, keepdims=True) - target) / len(labels)
        pulls = (error @ linear.T)[row[order]] * weight[order]
        slopes = [np.add.reduceat(pulls, by_column) + decay * vectors, hidden.T @ error + decay * linear, error.sum(axis=0)]
        for p, m, q, g in zip(parts, means, squares, slopes):
            m += 0.1 * (g - m)
            q += 0.01 * (g * g - q)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(q / (1 - 0.99**step)) + 1e-8)
    vectors, linear, bias = parts
    table[found] = SCALE * vectors @ (linear[:, 1] - linear[:, 0])
    return table, float(bias[1] - bias[0])


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1500) -> tuple[np.ndarray, float]:
    """Train on documents whose ``labels`` (doc_id, toxic) may be learnt from."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("label"))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    picked = [known.where(F.col("label") == c).orderBy(*order).limit(per_class) for c in (0, 1)]
    sample = staged(picked[0].union(picked[1]), "toxicity-sample")
    bags = docs.join(F.broadcast(sample), "doc_id").select("label", "text")
    rows = staged(bags.mapInArrow(_bags, "label int, buckets array<int>, weights array<float>"), "toxicity-bags").toArrow()
    buckets, weights = (rows[c].combine_chunks() for c in ("buckets", "weights"))
    return train(rows["label"].to_numpy(), buckets.value_lengths().to_numpy(), buckets.flatten().to_numpy(), weights.flatten().to_numpy())


def _scorer(table: np.ndarray, bias: float):
    def score(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for data, offsets in text_slices(texts):
            codes, firsts, buckets, owners = distinct_words(data, offsets)
            n = codes.max(initial=-1) + 1
            words = np.bincount(owners, table[buckets], minlength=n) / np.maximum(1, np.bincount(owners, minlength=n))
            sums = np.append(0, np.cumsum(words[codes]))[firsts]
            out.append(1 / (1 + np.exp(-np.clip(np.diff(sums) / np.maximum(1, np.diff(firsts)) + bias, -500, 500))))
        return pa.array(np.concatenate(out))

    return F.arrow_udf(score, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 3, fold: int = 1, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, held_out, score (1: toxic), predicted; learns from rows that are not held out."""
    score = _scorer(*fit(docs, labels.where(~held_out(folds, fold))))
    scored = docs.select("doc_id", held_out(folds, fold).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
