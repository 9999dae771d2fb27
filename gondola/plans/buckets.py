"""Parquet tables stored in buckets of their key.

Spark then joins new rows to the stored table bucket by bucket: only the new rows are shuffled, however large the
table has grown.  The files are an ordinary Parquet folder; the table definitions that tell
Spark about the buckets live in the session's catalogue and never own the files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _table_name() -> str:
    return f"gondola_{uuid.uuid4().hex}"


def write_buckets(df: DataFrame, location: str, keys: list[str], buckets: int) -> None:
    """Write ``df`` to the new folder ``location``, hashed by ``keys`` and sorted within each bucket."""
    name = _table_name()
    df.write.format("parquet").bucketBy(buckets, *keys).sortBy(*keys).option("path", location).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_buckets(spark: SparkSession, location: str, keys: list[str], buckets: int) -> DataFrame:
    name = _table_name()
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(location).schema)
    by = ", ".join(f"`{k}`" for k in keys)
    place = location.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS LOCATION '{place}'")
    return spark.table(name)
