"""Streaming audits of landing price lines: quarantine and late arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gondola.operators.feed_audit import price_quarantine
from gondola.operators.skew import broadcast_if_small
from gondola.plans.versions import read_latest, write_version
from gondola.schema import TABLE_PRICES
from gondola.sources.routing import routed_members

QUARANTINE_COLUMNS = ("line_id", "archive", "inner_zip", "productos_ean", "raw_price", "reason")


def start_price_quarantine(
    price_lines: DataFrame, members: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
):
    """Append routed price lines with an unusable list price to ``out_path``.

    A stream-static join with the routing (one row per retailer ZIP, broadcast
    after a size check) keeps only the members the loader reads; Spark's file sink commits each batch exactly
    once, so a restart neither loses nor repeats lines.
    """
    routing = broadcast_if_small(routed_members(members, TABLE_PRICES).checkpoint())
    routed = price_lines.join(routing, ["archive", "inner_zip", "member_path"], "left_semi")
    quarantined = price_quarantine(routed).select(*QUARANTINE_COLUMNS)
    writer = (
        quarantined.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_landings(price_lines: DataFrame, out_root: str, checkpoint: str, available_now: bool = True):
    """Keep the landing summary (archive, inner_zip, published_at, feed_date, lines) up to date.

    One row per landing, however many lines it has, so the state and the
    rewritten result stay small.
    """
    landings = price_lines.groupBy("archive", "inner_zip", "published_at", "feed_date").agg(
        F.count(F.lit(1)).alias("lines")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # The summary moves to one file; to coalesce it would put the state of all partitions into one task.
        write_version(batch.repartition(1), out_root, batch_id)

    writer = (
        landings.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def late_landings(landings: DataFrame) -> DataFrame:
    """Landings whose feed day is older than a feed day already received before them.

    The window runs over the landing summary (one row per retailer ZIP
    landing, not per line).
    """
    per_time = landings.groupBy("published_at").agg(F.max("feed_date").alias("d"))
    earlier = Window.orderBy(F.unix_micros("published_at")).rangeBetween(Window.unboundedPreceding, -1)
    seen = per_time.select("published_at", F.max("d").over(earlier).alias("max_seen_feed_date"))
    return (
        landings.join(seen, "published_at")
        .where(F.col("feed_date") < F.col("max_seen_feed_date"))
        .groupBy("archive", "inner_zip")
        .agg(
            F.min("published_at").alias("published_at"),
            F.sum("lines").cast("long").alias("lines"),
            F.max("max_seen_feed_date").alias("max_seen_feed_date"),
        )
    )


def read_late_lines(spark: SparkSession, out_root: str) -> DataFrame:
    landings = read_latest(spark, out_root)
    if landings is None:
        raise FileNotFoundError(f"no landing summary under {out_root}")
    return late_landings(landings)
