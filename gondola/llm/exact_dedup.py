"""Exact de-duplication with counting quotient filters.

Every partition builds filters over the 64-bit fingerprints of its texts.  A
filter splits a fingerprint into a quotient, kept as bit maps, and a
remainder, kept in sorted order with a count, so filters merge without loss by
merging their sorted remainders.  Fingerprints counted more than once are only
suspects: their texts are then compared byte by byte.

The row with the largest ``doc_id`` of equal texts stays.  Null texts equal
empty ones.  Rows repeating a ``doc_id`` count as separate copies; rows without
one count in their group but stay only if the whole group has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.llm.tables import staged, text_or_empty

BLOCK_ROWS = 1_000_000
FLUSH_ROWS = 4_000_000


@dataclass
class QuotientFilter:
    """Fingerprints of one block as quotient bit maps, sorted remainders and counts.

    The run of a quotient is the group of its remainders.  ``occupied`` has a bit
    for each quotient with a run, ``run_ends`` a bit for the last slot of a run.
    """

    remainder_bits: int
    occupied: np.ndarray
    run_ends: np.ndarray
    remainders: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> QuotientFilter:
        """From fingerprints of ``bits`` bits; repeated ones add up their counts."""
        order = np.argsort(fingerprints, kind="stable")
        found, start = np.unique(fingerprints[order], return_index=True)
        total = np.add.reduceat(counts[order], start) if len(found) else counts[:0]
        quotient_bits = min(bits - 32, max(3, int(len(found)).bit_length()))
        rest = bits - quotient_bits
        quotients = (found >> np.uint64(rest)).astype(np.int64)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        ends = np.append(quotients[1:] != quotients[:-1], True)[: len(found)]
        return cls(rest, np.packbits(occupied), np.packbits(ends), found & np.uint64((1 << rest) - 1), total)

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """The sorted fingerprints and their counts."""
        ends = np.unpackbits(self.run_ends, count=len(self.remainders))
        run = np.cumsum(ends) - ends
        quotients = np.flatnonzero(np.unpackbits(self.occupied)).astype(np.uint64)
        return (quotients[run] << np.uint64(self.remainder_bits)) | self.remainders, self.counts

    @classmethod
    def merged(cls, filters: list[QuotientFilter], bits: int) -> QuotientFilter:
        items = [f.items() for f in filters]
        return cls.of(np.concatenate([i[0] for i in items]), np.concatenate([i[1] for i in items]), bits)


FILTER_SCHEMA = "block int, remainder_bits int, occupied binary, run_ends binary, remainders binary, counts binary"


def _builder(block_bits: int):
    bits = 64 - block_bits

    def flush(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        prints = np.sort(np.concatenate(parts))
        blocks = (prints >> np.uint64(bits)).astype(np.int64) if block_bits else np.zeros(len(prints), np.int64)
        cuts = np.flatnonzero(np.diff(blocks, prepend=-1))
        rows = []
        for start, end in zip(cuts, [*cuts[1:], len(prints)]):
            own = prints[start:end] & np.uint64((1 << bits) - 1)
            f = QuotientFilter.of(own, np.ones(len(own), np.int64), bits)
            rows.append((int(blocks[start]), f.remainder_bits, f.occupied.tobytes(), f.run_ends.tobytes(), f.remainders.tobytes(), f.counts.tobytes()))
        types = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary(), pa.binary()]
        names = ["block", "remainder_bits", "occupied", "run_ends", "remainders", "counts"]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            if batch.num_rows:
                parts.append(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
                held += batch.num_rows
            if held >= FLUSH_ROWS:
                yield from flush(parts)
                parts, held = [], 0
        if parts:
            yield from flush(parts)

    return build


def _merger(block_bits: int):
    bits = 64 - block_bits

    def merge(group: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter(r["remainder_bits"], np.frombuffer(r["occupied"], np.uint8), np.frombuffer(r["run_ends"], np.uint8), np.frombuffer(r["remainders"], np.uint64), np.frombuffer(r["counts"], np.int64))
            for r in group.to_pylist()
        ]
        prints, counts = QuotientFilter.merged(filters, bits).items()
        block = np.uint64(group["block"][0].as_py() << bits if block_bits else 0)
        more = counts > 1
        return pa.table({"fingerprint": (prints[more] | block).view(np.int64), "n": counts[more]})

    return merge


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Values of a one-column table of 64-bit fingerprints that occur more than once: fingerprint, n."""
    block_bits = max(5, (fingerprints.count() // BLOCK_ROWS).bit_length() + 1)
    filters = fingerprints.mapInArrow(_builder(block_bits), FILTER_SCHEMA)
    return filters.groupBy("block").applyInArrow(_merger(block_bits), "fingerprint long, n long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    suspects = staged(repeated_fingerprints(texts.select(F.xxhash64("text").alias("fingerprint"))), "suspects")
    # Grouping by the text itself compares bytes; copies combine before the shuffle.
    groups = (
        texts.withColumn("fingerprint", F.xxhash64("text"))
        .join(suspects.select("fingerprint"), "fingerprint", "left_semi")
        .groupBy("text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") > 1)
        .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    # Read back as a plain table, so that Spark can split the rows of a large group when it joins them.
    groups = staged(groups, "text-groups")
    rows = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )
