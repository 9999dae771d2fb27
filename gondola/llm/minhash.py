"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

A document's set holds its distinct runs of five words.  One permutation of the
shingles fills all bins of its signature (one-permutation hashing); an empty bin
copies a non-empty one chosen at random, but alike for all documents (optimal
densification).  Documents with equal bands of the signature share a bucket.

Buckets never emit all pairs.  Documents with identical sets are merged first;
then every member of a bucket is compared with the bucket's least document only,
its center, which makes a star.  Where the members around a center still lie in separate
components, those outside the largest one are compared with all others in blocks of
bounded size, and a block returns only the links that join components.  So no link that
the signatures found is lost.  Every link is confirmed on the whole sets.

Documents without words link with nothing.  Null texts count as empty ones.
Rows that repeat a ``doc_id`` share its component; rows without one are kept and
link with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.spans import U, mix, shingle_sets, text_slices
from gondola.llm.tables import staged
from gondola.operators.components import connected_components

BANDS, ROWS = 32, 4
BINS = BANDS * ROWS
BLOCK = 256  # documents on either side of a block of comparisons
COLUMNS = 4096  # shingles compared at a time within a block
SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def donor_order(bins: int = BINS) -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a non-empty one, itself first."""
    keys = mix(np.arange(bins * bins, dtype=U) + U(1)).reshape(bins, bins)
    np.fill_diagonal(keys, 0)
    return np.argsort(keys, axis=1)


def signature(shingles: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The least shingle of each bin; ``shingles`` are sorted, so a bin is a range of them."""
    bins = len(order)
    firsts = np.searchsorted(shingles, np.arange(bins, dtype=U) << U(64 - (bins - 1).bit_length()))
    filled = np.append(firsts[1:], len(shingles)) > firsts
    donors = order[np.arange(bins), filled[order].argmax(axis=1)]
    return shingles[firsts[donors]]


def _signer(width: int):
    order = donor_order()
    weights = mix(np.arange(BINS, dtype=U) + U(77)).reshape(BANDS, ROWS) | U(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, set_a, set_b, bands = [], [], [], []
            for data, offsets in text_slices(batch.column(1)):
                for s in shingle_sets(data, offsets, width):
                    sizes.append(len(s))
                    set_a.append(s.sum(dtype=U))
                    set_b.append(mix(s ^ U(0x5BF0)).sum(dtype=U))
                    bands.append(mix((signature(s, order).reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=U)) if len(s) else None)
            flat = np.concatenate([b for b in bands if b is not None] or [np.zeros(0, U)])
            ends = np.cumsum([0, *(0 if b is None else BANDS for b in bands)])
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(set_a, U).view(np.int64)),
                    pa.array(np.array(set_b, U).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64))),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sign


def _shingler(width: int):
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for data, offsets in text_slices(batch.column(1)):
                sets = shingle_sets(data, offsets, width)
                ends = np.cumsum([0, *map(len, sets)])
                flat = pa.array(np.concatenate(sets).view(np.int64))
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(sets)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                    ["id", "shingles"],
                )
                at += len(sets)

    return shingle


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets' intersection is at least ``percent`` of their union."""
    left = sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b"))
    right = sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(left, "b")
        .join(right, "a")
        .select("a", "b", both.alias("both"), (F.size("set_a") + F.size("set_b") - both).alias("either"))
        .where(F.col("both") * 100 >= F.col("either") * percent)
        .select("a", "b")
    )


def _bucket_members(documents: DataFrame) -> DataFrame:
    """Members of buckets with at least two documents: bucket, id, center (least id)."""
    buckets = documents.select("id", F.posexplode("bands").alias("band", "key")).select(
        F.xxhash64("band", "key").alias("bucket"), "id"
    )
    shared = (
        buckets.groupBy("bucket")
        .agg(F.min("id").alias("center"), F.max("id").alias("last"))
        .where("center < last")
        .select("bucket", "center")
    )
    return staged(buckets.join(staged(shared, "shared-buckets"), "bucket"), "bucket-members")


def _linker(percent: int):
    def incidence(rows: np.ndarray, columns: np.ndarray, first: int, height: int) -> np.ndarray:
        here = slice(*np.searchsorted(columns, [first, first + COLUMNS]))
        matrix = np.zeros((height, COLUMNS), np.float32)
        matrix[rows[here], columns[here] - first] = 1
        return matrix

    def side(table: pa.Table) -> tuple[np.ndarray, ...]:
        lists = table["shingles"].combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        shingles, rows = lists.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(shingles, kind="stable")
        return table["id"].to_numpy(), table["component"].to_numpy(), sizes, shingles[order], rows[order]

    def link(block: pa.Table) -> pa.Table:
        """For every outsider, one confirmed link to each other component among the members."""
        empty = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        outside, members = block.filter(block["outside"]), block.filter(pc.invert(block["outside"]))
        if not len(outside) or not len(members):
            return empty
        (a, part_a, size_a, shingles_a, rows_a), (b, part_b, size_b, shingles_b, rows_b) = side(outside), side(members)
        shared = np.intersect1d(shingles_a, shingles_b)
        in_a, in_b = np.isin(shingles_a, shared), np.isin(shingles_b, shared)
        columns_a, columns_b = np.searchsorted(shared, shingles_a[in_a]), np.searchsorted(shared, shingles_b[in_b])
        both = np.zeros((len(a), len(b)), np.float32)
        for first in range(0, len(shared), COLUMNS):
            both += incidence(rows_a[in_a], columns_a, first, len(a)) @ incidence(rows_b[in_b], columns_b, first, len(b)).T
        near = both * 100 >= (size_a[:, None] + size_b - both) * percent
        i, j = np.nonzero(near & (part_a[:, None] != part_b))
        _, once = np.unique(np.stack([i, part_b[j]]), axis=1, return_index=True)
        return pa.table({"a": a[i[once]], "b": b[j[once]]}) if len(i) else empty

    return link


def _outside_links(stars: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components around the same center, from comparing the members outside the largest one with all."""
    members = staged(
        stars.select(F.col("a").alias("center"), F.col("b").alias("id"))
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("center", "id", F.coalesce("component", "id").alias("component")),
        "star-members",
    )
    split = (
        members.groupBy("center", "component")
        .agg(F.count(F.lit(1)).alias("size"))
        .groupBy("center")
        .agg(F.max(F.struct("size", "component")).alias("top"), F.sum("size").alias("total"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1")
        .select(
            "center",
            F.col("top.component").alias("largest"),
            F.ceil((F.col("total") - F.col("top.size")) / BLOCK).cast("int").alias("rows"),
            F.ceil(F.col("total") / BLOCK).cast("int").alias("columns"),
        )
    )
    full = members.join(staged(split, "split-stars"), "center").join(sets, "id")
    block = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))
    side = lambda outside, row, column: full.where(~F.lit(outside) | (F.col("component") != F.col("largest"))).select(
        "center", row.alias("row"), column.alias("column"), F.lit(outside).alias("outside"), "id", "component", "shingles"
    )
    blocks = side(True, block("rows"), every("columns")).union(side(False, every("rows"), block("columns")))
    return blocks.groupBy("center", "row", "column").applyInArrow(_linker(percent), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id (least linked doc_id), kept."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = staged(texts.mapInArrow(_signer(width), SIGNATURE_SCHEMA), "signatures")
    same = staged(
        signed.where("n_shingles > 0 and doc_id is not null")
        .groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("first_id")),
        "equal-sets",
    )
    signed = signed.join(same, ["set_a", "set_b", "n_shingles"], "left")
    firsts = signed.where("doc_id = first_id").select(F.col("doc_id").alias("id"), "bands")
    members = _bucket_members(firsts)
    candidates = staged(members.select(F.col("id").alias("doc_id")).distinct(), "candidates")
    sets = staged(
        texts.join(candidates, "doc_id", "left_semi").mapInArrow(_shingler(width), "id long, shingles array<long>"),
        "shingle-sets",
    )
    stars = staged(members.where("id != center").select(F.col("center").alias("a"), F.col("id").alias("b")).distinct(), "stars")
    links = staged(_confirmed(stars, sets, percent), "star-links")
    links = links.union(staged(_outside_links(stars, connected_components(links), sets, percent), "outside-links"))
    components = connected_components(links).withColumnRenamed("node", "first_id")
    component = F.coalesce("component", "first_id", "doc_id")
    return signed.select("doc_id", "n_shingles", "first_id").join(components, "first_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id").isNull() | (F.col("doc_id") == component)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with one document left of each group of near duplicates."""
    dropped = staged(near_duplicates(docs, width, percent).where("not kept").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
