"""A dated history of snapshots, loaded from a folder of daily archives.

A run loads the archives that the history lacks, in steps of some days.  A step decodes its archives together, writes
their merchants, branches and prices into a new folder, and then writes one record of all its archives.  Readers
go by the records, so of every day they see all three tables or none.  A stopped run loses
its current step at most; the next run starts from the records and loads only what is missing.

Archives that cannot be read, or lack retailer ZIPs or a price file, are refused and the others still load.  A refused
archive is looked at again in every run, so a repaired copy loads.  Archives are never changed or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.plans.snapshot import ROWS_PER_FILE, loading_problems, manifest_feed
from gondola.plans.storage import read_if_present, staged
from gondola.schema import BRANCHES_SCHEMA, MERCHANT_KEY_COLUMNS, PRICES_SCHEMA, TABLE_BRANCHES, TABLE_MERCHANTS, TABLE_PRICES
from gondola.sources.archive import archive_manifest, find_archives
from gondola.sources.extract import Snapshot, extract_branches, extract_merchants, extract_prices

TABLES = (TABLE_MERCHANTS, TABLE_BRANCHES, TABLE_PRICES)
RECORD = "archive string, feed_date date, location string, merchants long, branches long, prices long"
DAYS_AT_ONCE = 31
# What a day reads as that has no rows of a table.
EMPTY_TABLES = {
    TABLE_MERCHANTS: ", ".join(f"{c} string" for c in MERCHANT_KEY_COLUMNS),
    TABLE_BRANCHES: BRANCHES_SCHEMA,
    TABLE_PRICES: PRICES_SCHEMA,
}


def loaded_archives(spark: SparkSession, root: str) -> DataFrame:
    """One row for each archive in the history: its day, where its tables lie and how many rows they have."""
    records = read_if_present(spark.read.schema(RECORD).format("json"), f"{root.rstrip('/')}/_loaded/*")
    if records is None:
        return spark.createDataFrame([], RECORD)
    # Two runs at the same time may both load an archive; readers take the same one of the copies.
    return records.groupBy("archive").agg(F.min_by(F.struct(*records.columns), "location").alias("r")).select("r.*")


def _store(manifest: DataFrame, root: str) -> None:
    """Load the manifest's archives into a new folder, then record them."""
    spark = manifest.sparkSession
    step = uuid.uuid4().hex[:12]
    location = f"{root}/days/{step}"
    feed = manifest_feed(manifest)
    # Prices are stored as they are decoded and parsed: the sort by range reads its input twice.
    prices = staged(extract_prices(feed, lineage=("archive",)), "backfill-prices")
    files = prices.count() // ROWS_PER_FILE + manifest.select("archive").distinct().count()
    order = [F.col(c).asc_nulls_last() for c in ("archive", "productos_ean", "id_comercio", "id_sucursal")]
    tables = {
        TABLE_PRICES: prices.repartitionByRange(files, *order).sortWithinPartitions(*order),
        TABLE_BRANCHES: extract_branches(feed, lineage=("archive",)),
        TABLE_MERCHANTS: extract_merchants(feed, lineage=("archive",)),
    }
    record = manifest.groupBy("archive").agg(F.max("feed_date").alias("feed_date")).withColumn("location", F.lit(location))
    for name in TABLES:
        tables[name].write.partitionBy("archive").parquet(f"{location}/{name}")
        stored = read_if_present(spark.read.schema("archive string").format("parquet"), f"{location}/{name}")
        record = record.join(stored.groupBy("archive").agg(F.count(F.lit(1)).alias(name)), "archive", "left")
    record.fillna(0, list(TABLES)).coalesce(1).write.json(f"{root}/_loaded/{step}")


def backfill(spark: SparkSession, location: str, root: str, days_at_once: int = DAYS_AT_ONCE) -> DataFrame:
    """Load the archives at ``location`` that the history at ``root`` lacks; one row per archive with its outcome.

    Columns: archive, feed_date, status ('loaded' or 'refused'), problems, merchants, branches, prices (rows stored) and
    is_current (the loaded archive of the latest day).
    """
    root = root.rstrip("/")
    archives = find_archives(spark, location).checkpoint()
    manifest = staged(archive_manifest(archives.join(loaded_archives(spark, root), "archive", "left_anti")), "manifest")
    problems = loading_problems(manifest).groupBy("archive").agg(F.sort_array(F.collect_set("problem")).alias("problems")).checkpoint()
    sound = manifest.join(problems, "archive", "left_anti")
    # The names of the archives to load, one for each day.
    names = [r[0] for r in sound.groupBy("archive").agg(F.max("feed_date").alias("day")).orderBy("day", "archive").collect()]
    for start in range(0, len(names), days_at_once):
        _store(sound.where(F.col("archive").isin(names[start : start + days_at_once])), root)

    loaded = loaded_archives(spark, root)
    latest = loaded.agg(F.max(F.struct("feed_date", "archive")).alias("latest"))
    refused = manifest.groupBy("archive").agg(F.max("feed_date").alias("day")).join(problems, "archive")
    return (
        archives.select("archive")
        .join(loaded, "archive", "left")
        .join(refused, "archive", "left")
        .select(
            "archive",
            F.coalesce("feed_date", "day").alias("feed_date"),
            F.when(F.col("location").isNull(), "refused").otherwise("loaded").alias("status"),
            F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
            *[F.coalesce(t, F.lit(0)).cast("long").alias(t) for t in TABLES],
            F.coalesce(F.struct("feed_date", "archive") == latest.scalar(), F.lit(False)).alias("is_current"),
        )
    )


def read_day(spark: SparkSession, root: str, day: str) -> Snapshot:
    """The three tables of one feed day (``yyyy-mm-dd``)."""
    row = loaded_archives(spark, root).where(F.col("feed_date") == F.lit(day).cast("date")).orderBy(F.desc("archive")).first()
    if row is None:
        raise FileNotFoundError(f"no archive of {day} under {root}")

    def table(name: str) -> DataFrame:
        if not row[name]:
            return spark.createDataFrame([], EMPTY_TABLES[name])
        return spark.read.parquet(f"{row['location']}/{name}").where(F.col("archive") == row["archive"]).drop("archive")

    return Snapshot(prices=table(TABLE_PRICES), branches=table(TABLE_BRANCHES), merchants=table(TABLE_MERCHANTS))
