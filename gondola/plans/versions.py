"""Versioned tables: write a new version, then mark it; readers take the newest mark.

Used for tables that are replaced as a whole (current prices after an
upsert, the result of a complete-mode stream).  Every write goes to a new
folder, so nothing already written is ever overwritten or removed, and a
version is only visible once its marker exists: a reader never sees a
half-written version.  Writing the same version again (a retried step) adds
an equal copy; readers take one of them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from gondola.plans.buckets import read_buckets, write_buckets
from gondola.plans.storage import read_if_present

MARKS = "_marks"
MARK_SCHEMA = "version long, location string, bucket_keys array<string>, buckets int"


def _latest_mark(spark: SparkSession, root: str) -> Row | None:
    marks = read_if_present(spark.read.schema(MARK_SCHEMA).format("json"), f"{root.rstrip('/')}/{MARKS}/*")
    return None if marks is None else marks.orderBy(F.desc("version"), "location").first()


def latest_version(spark: SparkSession, root: str) -> tuple[int, str] | None:
    row = _latest_mark(spark, root)
    return None if row is None else (row["version"], row["location"])


def write_version(
    df: DataFrame, root: str, version: int, partition_by: list[str] | None = None, bucket_keys: list[str] | None = None, buckets: int = 0
) -> str:
    """Write ``df`` as version ``version`` into a new folder, then mark it; with ``bucket_keys``, in ``buckets`` buckets."""
    root = root.rstrip("/")
    attempt = uuid.uuid4().hex[:12]
    location = f"{root}/v{version:012d}-{attempt}"
    if bucket_keys:
        write_buckets(df, location, bucket_keys, buckets)
    else:
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
    mark = df.sparkSession.createDataFrame([(version, location, bucket_keys, buckets)], MARK_SCHEMA)
    mark.coalesce(1).write.mode("errorifexists").json(f"{root}/{MARKS}/{version:012d}-{attempt}")
    return location


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    latest = _latest_mark(spark, root)
    if latest is None:
        return None
    if latest["buckets"]:
        return read_buckets(spark, latest["location"], latest["bucket_keys"], latest["buckets"])
    return spark.read.parquet(latest["location"])


def stored_buckets(spark: SparkSession, root: str) -> int:
    """In how many buckets the newest version is stored; 0 for a table without any."""
    latest = _latest_mark(spark, root)
    return latest["buckets"] or 0 if latest else 0
