"""Streaming jobs: results equal the batch jobs and restarts neither lose nor repeat input."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from gondola.operators.requests import request_volume_by_hour
from gondola.sources.feed import Feed, RequestLogs
from gondola.streaming.feeds import QUARANTINE_COLUMNS, start_price_quarantine
from gondola.streaming.requests import read_request_counts, start_request_counts


def table(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_landing(spark, df, folder, key, parts):
    """Write ``df`` as ``parts`` landing files (made-up arrival batches)."""
    for i in range(parts):
        df.where(F.pmod(F.col(key), F.lit(parts)) == i).coalesce(1).write.parquet(f"{folder}/part={i}")


def test_request_counts_restart_does_not_double_count(spark, scratch, sf001):
    logs = RequestLogs.read(spark, sf001)
    land = {}
    for name, df in (("s", logs.searches), ("b", logs.baskets), ("d", logs.details)):
        land[name] = os.path.join(scratch, name)
        _split_landing(spark, df.unionByName(df), land[name], "request_id", 3)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def streams():
        return [
            spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(land[n] + "/*")
            for n, df in (("s", logs.searches), ("b", logs.baskets), ("d", logs.details))
        ]

    start_request_counts(*streams(), out, ckpt).awaitTermination()
    first = table(read_request_counts(spark, out))
    start_request_counts(*streams(), out, ckpt).awaitTermination()  # restart: nothing new
    again = table(read_request_counts(spark, out))
    batch = request_volume_by_hour(logs.searches, logs.baskets, logs.details)
    expected = table(batch.select("kind", "hour_start", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")), "requests"))
    assert first == again == expected


def stages_with_tasks(spark, query, tasks):
    """How many of the query's stages ran in ``tasks`` tasks."""
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    stages = [tracker.getStageInfo(stage) for stage in {stage for job in jobs for stage in job.stageIds}]
    return sum(stage.numTasks == tasks for stage in stages if stage)


def test_request_counts_keep_each_partition_of_the_state_in_its_own_task(spark, scratch, sf0001):
    from gondola.sources.feed import stream_table

    streams = [stream_table(spark, sf0001, f"{kind}_requests") for kind in ("search", "basket", "detail")]
    query = start_request_counts(*streams, f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    # Both the requests seen and the counts are state.
    assert stages_with_tasks(spark, query, int(spark.conf.get("spark.sql.shuffle.partitions"))) == 2


def test_landings_keep_each_partition_of_the_state_in_its_own_task(spark, scratch, sf0001):
    from gondola.sources.feed import stream_table
    from gondola.streaming.feeds import start_landings

    query = start_landings(stream_table(spark, sf0001, "feed_prices"), f"{scratch}/out", f"{scratch}/ckpt")
    query.awaitTermination()
    assert stages_with_tasks(spark, query, int(spark.conf.get("spark.sql.shuffle.partitions"))) == 1


def test_quarantine_stream_restart(spark, scratch, sf001):
    feed = Feed.read(spark, sf001)
    land = os.path.join(scratch, "prices")
    _split_landing(spark, feed.prices, land, "line_id", 2)
    out, ckpt = os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    stream = spark.readStream.schema(feed.prices.schema).option("maxFilesPerTrigger", 1)
    start_price_quarantine(stream.parquet(land + "/part=0"), feed.members, out, ckpt).awaitTermination()
    start_price_quarantine(stream.parquet(land + "/part=0"), feed.members, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == got.select("line_id").distinct().count() > 0
    assert set(got.columns) == set(QUARANTINE_COLUMNS)


def test_live_snapshot_and_chain_minima_equal_batch_definitions(spark, scratch, sf001):
    from gondola.sources.extract import extract_merchants, extract_prices
    from gondola.sources.feed import stream_table
    from gondola.streaming.live import (
        LIVE_PRICE_COLUMNS,
        live_chain_min_prices,
        live_prices,
        start_live_merchants,
        start_live_prices,
    )

    feed = Feed.read(spark, sf001)
    out, ckpt = os.path.join(scratch, "live"), os.path.join(scratch, "ckpt")
    start_live_merchants(spark, stream_table(spark, sf001, "feed_merchants"), feed.members, out, ckpt + "/m").awaitTermination()
    start_live_prices(
        spark, stream_table(spark, sf001, "feed_prices"), feed.members, out, ckpt + "/p", keep_minima=True
    ).awaitTermination()
    # A restart finds nothing new and changes nothing.
    start_live_prices(
        spark, stream_table(spark, sf001, "feed_prices"), feed.members, out, ckpt + "/p", keep_minima=True
    ).awaitTermination()

    lines = extract_prices(feed, None, lineage=("inner_zip", "feed_date"))
    newest = lines.groupBy("inner_zip").agg(F.max("feed_date").alias("feed_date"))
    expected = lines.join(newest, ["inner_zip", "feed_date"], "left_semi").select(*LIVE_PRICE_COLUMNS)
    assert table(live_prices(spark, out, all_landed=True)) == table(expected)

    merchants = (
        extract_merchants(feed, None, lineage=("inner_zip", "feed_date"))
        .where("id_comercio IS NOT NULL AND id_bandera IS NOT NULL")
        .select("inner_zip", "feed_date", "id_comercio", "id_bandera", "comercio_bandera_nombre")
        .distinct()
    )
    counting = expected.where("productos_ean IS NOT NULL AND productos_precio_lista > 0")
    want = (
        counting.join(merchants, ["inner_zip", "feed_date", "id_comercio", "id_bandera"])
        .groupBy("comercio_bandera_nombre", "productos_ean")
        .agg(F.min("productos_precio_lista").alias("precio_minimo"))
    )
    assert table(live_chain_min_prices(spark, out, all_landed=True)) == table(want)


def test_late_lines_equal_brute_force(spark, scratch, sf001):
    from gondola.sources.feed import stream_table
    from gondola.streaming.feeds import read_late_lines, start_landings

    out, ckpt = os.path.join(scratch, "late"), os.path.join(scratch, "ckpt")
    start_landings(stream_table(spark, sf001, "feed_prices"), out, ckpt).awaitTermination()
    got = table(read_late_lines(spark, out))
    landings = (
        Feed.read(spark, sf001).prices.groupBy("archive", "inner_zip", "published_at", "feed_date").count().collect()
    )
    expected = {}
    for r in landings:
        seen = [x["feed_date"] for x in landings if x["published_at"] < r["published_at"]]
        if seen and r["feed_date"] < max(seen):
            key = (r["archive"], r["inner_zip"])
            prev = expected.get(key)
            expected[key] = (
                r["published_at"] if prev is None else min(prev[0], r["published_at"]),
                r["count"] + (0 if prev is None else prev[1]),
                max(seen) if prev is None else max(prev[2], max(seen)),
            )
    want = sorted(((k[0], k[1], *v) for k, v in expected.items()), key=repr)
    assert got == want and want


class Landing:
    """Made-up price lines that land file by file in a live table."""

    def __init__(self, spark, folder):
        from gondola.streaming import live

        self.spark, self.live, self.folder, self.files = spark, live, folder, 0
        members = [(f"a{day}", "z1.zip", "productos.csv") for day in (1, 2, 3)] + [("a1", "z2.zip", "productos.csv")]
        self.members = spark.createDataFrame(
            [(*m, 1, None, None, None) for m in members],
            "archive string, inner_zip string, member_path string, entry_order int, header string, "
            "feed_date date, published_at timestamp",
        )

    def lines(self, *rows):
        """Rows: day, retailer ZIP, hour of publication, EAN, price and, if another, the member."""
        texts = [
            (f"a{day}", f"2026-06-0{day}", f"2026-06-0{day} {hour:02}:00:00", z, *(member or ["productos.csv"]), "1", "1", ean, price)
            for day, z, hour, ean, price, *member in rows
        ]
        df = self.spark.createDataFrame(
            texts,
            "archive string, feed_date string, published_at string, inner_zip string, member_path string, "
            "id_comercio string, id_bandera string, productos_ean string, productos_precio_lista string",
        )
        return df.withColumns({"feed_date": F.to_date("feed_date"), "published_at": F.to_timestamp("published_at")})

    def land(self, *rows):
        df = self.lines(*rows)
        df.coalesce(1).write.parquet(f"{self.folder}/in/part={self.files}")
        self.files += 1
        stream = self.spark.readStream.schema(df.schema).parquet(f"{self.folder}/in/*")
        out, checkpoint = f"{self.folder}/live", f"{self.folder}/checkpoint"
        self.live.start_live_prices(self.spark, stream, self.members, out, checkpoint, keep_minima=True).awaitTermination()

    def shown(self, **options):
        return sorted(r["productos_ean"] for r in self.live.live_prices(self.spark, f"{self.folder}/live", **options).collect())


def test_a_retailers_new_day_is_shown_only_once_it_is_whole(spark, scratch):
    landing = Landing(spark, scratch)
    landing.land((1, "z1.zip", 8, "A", "1"), (1, "z1.zip", 8, "B", "2"), (1, "z2.zip", 9, "C", "3"))
    assert landing.shown() == ["A", "B"]
    assert landing.shown(all_landed=True) == ["A", "B", "C"]
    # The second day of z1 arrives in three batches; until the next landing begins, readers see the first.
    for ean in ("D", "E", "F"):
        landing.land((2, "z1.zip", 8, ean, "4"))
        assert landing.shown() == ["A", "B", "C"]
    # A batch written again after a failure adds no lines.
    again = landing.live._price_batch_writer(landing.live._routing(landing.members, "prices"), f"{scratch}/live", True)
    again(landing.lines((2, "z1.zip", 8, "F", "4")), 3)
    assert landing.shown(all_landed=True) == ["C", "D", "E", "F"]
    # The third day of z1 has only lines of a member that is not read, and still replaces the second.
    landing.land((3, "z1.zip", 8, "G", "5", "productos_2.csv"))
    assert landing.shown() == ["C", "D", "E", "F"]
    assert landing.shown(all_landed=True) == ["C"]


def test_only_missing_files_count_as_not_yet_written(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from gondola.plans.storage import read_if_present

    assert read_if_present(spark.read.format("parquet"), f"{scratch}/none") is None
    os.mkdir(f"{scratch}/empty")
    with pytest.raises(AnalysisException):
        read_if_present(spark.read.format("parquet"), f"{scratch}/empty")
