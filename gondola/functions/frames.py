"""Frame-level helpers for feed files read separately (one DataFrame per file).

Files from different retailers order and spell their columns differently.
Normalise each file's header first, then project it onto the table's columns
and union the files by name - never by position.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalise_headers(df: DataFrame) -> DataFrame:
    """Strip and lower-case every column name (first occurrence wins on a clash)."""
    seen: dict[str, int] = {}
    names = []
    for c in df.columns:
        n = c.strip().lower()
        if n in seen:
            seen[n] += 1
            n = f"{n}__{seen[n]}"
        else:
            seen[n] = 0
        names.append(n)
    return df.toDF(*names)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Keep the schema's columns in its order; absent ones become typed NULLs."""
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in df.columns else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


def union_feeds(frames: list[DataFrame | None]) -> DataFrame:
    """Union all by column name, keeping duplicates and filling missing columns with NULL.

    ``None`` entries (files that were absent) are skipped; an empty list is an
    error, like a table no retailer published.
    """
    present = [f for f in frames if f is not None]
    if not present:
        raise ValueError("no frames to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), present)
