"""Per-branch price history: changes between archives and the current-prices upsert."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from gondola.operators.history import price_changes_between_archives
from gondola.plans.upsert import current_prices, upsert_current_prices

SCHEMA = (
    "id_comercio string, id_bandera string, id_sucursal string, productos_ean string, "
    "productos_precio_lista double, feed_date date"
)
D1, D2, D3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)


def day(spark, rows, d):
    return spark.createDataFrame([(*r, d) for r in rows], SCHEMA)


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_newer_days_win_and_late_archives_never_overwrite(spark, scratch):
    # Made-up branch prices over three feed days.
    root = os.path.join(scratch, "current")
    d1 = day(spark, [("1", "1", "1", "A", 10.0), ("1", "1", "1", "A", 9.0), ("1", "1", "1", "B", 5.0)], D1)
    d2 = day(spark, [("1", "1", "1", "A", 11.0), ("1", "1", "1", "C", 0.0), (None, "1", "1", "D", 3.0)], D2)
    d3 = day(spark, [("1", "1", "1", "B", 7.0)], D3)
    upsert_current_prices(spark, root, d1)
    upsert_current_prices(spark, root, d3)
    upsert_current_prices(spark, root, d2)  # lands late
    expected = [("1", "1", "1", "A", 11.0, D2), ("1", "1", "1", "B", 7.0, D3)]
    assert table(current_prices(spark, root)) == expected
    upsert_current_prices(spark, root, d2)  # merged again
    upsert_current_prices(spark, root, d1)
    assert table(current_prices(spark, root)) == expected


def test_upsert_equals_one_shot_aggregation(spark, scratch, sf001):
    from gondola.sources.extract import extract_prices
    from gondola.sources.feed import Feed

    feed = Feed.read(spark, sf001)
    names = [r[0] for r in feed.members.select("archive").distinct().orderBy(F.desc("archive")).collect()][:3]
    root = os.path.join(scratch, "current")
    for name in names:  # newest first: every later merge is a late archive
        upsert_current_prices(spark, root, extract_prices(feed, name, lineage=("feed_date",)))
    every = extract_prices(feed, None, lineage=("archive", "feed_date")).where(F.col("archive").isin(names))
    key = ["id_comercio", "id_bandera", "id_sucursal", "productos_ean"]
    valid = every.where((F.col("productos_precio_lista") > 0) & F.col("productos_ean").isNotNull()
                        & F.col("id_comercio").isNotNull() & F.col("id_bandera").isNotNull()
                        & F.col("id_sucursal").isNotNull())
    latest = valid.groupBy(*key).agg(F.max("feed_date").alias("feed_date"))
    expected = valid.join(latest, [*key, "feed_date"]).groupBy(*key, "feed_date").agg(
        F.min("productos_precio_lista").alias("productos_precio_lista")
    ).select(*key, "productos_precio_lista", "feed_date")
    assert table(current_prices(spark, root)) == table(expected)


def test_price_changes(spark):
    # Made-up branch prices for two feed days.
    old = day(spark, [("1", "1", "1", "A", 10.0), ("1", "1", "1", "A", 8.0), ("1", "1", "1", "B", 5.0)], D1)
    new = day(spark, [("1", "1", "1", "A", 10.0), ("1", "1", "1", "B", 5.0), ("1", "1", "1", "C", 1.0)], D2)
    got = table(price_changes_between_archives(old, new))
    assert got == [("1", "1", "1", "A", 8.0, 10.0, 0.25)]
