"""Hourly request counts as the three request logs stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.plans.versions import read_latest, write_version


def request_counts(searches: DataFrame, baskets: DataFrame, details: DataFrame) -> DataFrame:
    """Tumbling one-hour windows of distinct requests per kind (works on streams and batches).

    No watermark: a request arriving late still counts.  The de-duplication
    state holds one key per request, spread over the shuffle partitions.
    """
    def pick(df: DataFrame, kind: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "request_id", "requested_at")

    events = pick(searches, "search").unionByName(pick(baskets, "basket")).unionByName(pick(details, "detail"))
    return (
        events.dropDuplicates(["kind", "request_id"])
        .groupBy("kind", F.window("requested_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            "kind",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "requests",
        )
    )


def start_request_counts(
    searches: DataFrame, baskets: DataFrame, details: DataFrame, out_root: str, checkpoint: str,
    available_now: bool = True,
):
    counts = request_counts(searches, baskets, details)

    def write(batch: DataFrame, batch_id: int) -> None:
        # The few counts move to one file; to coalesce them would put the state of all partitions into one task.
        write_version(batch.repartition(1), out_root, batch_id)

    writer = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_request_counts(spark: SparkSession, out_root: str) -> DataFrame:
    df = read_latest(spark, out_root)
    if df is None:
        raise FileNotFoundError(f"no request counts under {out_root}")
    return df
