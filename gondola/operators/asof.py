"""Basket comparison against the prices that were live when each request was made.

A retailer ZIP's live archive at time t is the one with the greatest feed day
among its landings published at or before t.  Per retailer ZIP that gives a
sequence of intervals ``[valid_from, valid_to)``, one per landing that
brought a newer feed day; a late landing of an older day never starts one.

Prices get their chain's name before any request does, for the time in which both
are live.  All offers of a product on a day then form one row (intervals
are exploded into the UTC days they span), and every requested item
meets one such row, however often the product is asked for.  Of its offers those
live at the request time count.  Chains and landings of a day bound its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.ids import clean_id
from gondola.functions.prices import is_valid_price
from gondola.operators.chains import CHAIN, EAN, PRICE
from gondola.operators.lookup import TOTAL_DECIMAL, round_total
from gondola.operators.requests import unique_requests, valid_basket
from gondola.schema import TABLE_MERCHANTS, TABLE_PRICES
from gondola.sources.extract import clean_price_columns
from gondola.sources.feed import Feed
from gondola.sources.routing import retailer_zips, routed_lines

FAR_FUTURE = "9999-12-31 00:00:00"


def live_intervals(members: DataFrame, until: F.Column | None = None) -> DataFrame:
    """(inner_zip, archive, valid_from, valid_to) for each landing that brought a newer feed day."""
    landings = (
        retailer_zips(members)
        .groupBy("inner_zip", "published_at")
        .agg(F.max_by(F.struct("feed_date", "archive"), "feed_date").alias("l"))
        .select("inner_zip", "published_at", "l.feed_date", "l.archive")
    )
    # Per retailer ZIP: one row per landing, so the window spans a few hundred rows at most.
    before = Window.partitionBy("inner_zip").orderBy("published_at").rowsBetween(Window.unboundedPreceding, -1)
    newer = landings.withColumn("prev_max", F.max("feed_date").over(before)).where(
        F.col("prev_max").isNull() | (F.col("feed_date") > F.col("prev_max"))
    )
    nxt = Window.partitionBy("inner_zip").orderBy("published_at")
    return newer.select(
        "inner_zip",
        "archive",
        F.col("published_at").alias("valid_from"),
        F.coalesce(F.lead("published_at").over(nxt), F.to_timestamp(F.lit(FAR_FUTURE))).alias("valid_to"),
    )


def _days(intervals: DataFrame, last_day: F.Column) -> DataFrame:
    start = F.to_date("valid_from")
    end = F.least(F.to_date("valid_to"), last_day)
    return intervals.where(start <= last_day).withColumn("day", F.explode(F.sequence(start, end)))


def asof_basket_comparison(baskets: DataFrame, feed: Feed) -> DataFrame:
    req = unique_requests(baskets).where(valid_basket(F.col("eans")))
    items = req.select(
        "request_id",
        "requested_at",
        F.to_date("requested_at").alias("day"),
        F.size("eans").alias("n_items"),
        F.explode("eans").alias(EAN),
    )
    last_day = items.agg(F.max("day")).scalar()
    intervals = live_intervals(feed.members)

    lines = routed_lines(feed.prices, feed.members, TABLE_PRICES)
    prices = lines.select("inner_zip", "archive", *clean_price_columns(lines)).where(
        F.col(EAN).isNotNull() & is_valid_price(PRICE)
    )
    wanted = items.select(EAN).distinct()
    zip_item = (
        prices.join(wanted, EAN, "left_semi")
        .groupBy("inner_zip", "archive", "id_comercio", "id_bandera", EAN)
        .agg(F.min(PRICE).alias("p"))
    )

    merchants = routed_lines(feed.merchants, feed.members, TABLE_MERCHANTS).select(
        "inner_zip",
        "archive",
        clean_id("id_comercio").alias("id_comercio"),
        clean_id("id_bandera").alias("id_bandera"),
        CHAIN,
    ).where(F.col("id_comercio").isNotNull() & F.col("id_bandera").isNotNull()).distinct()
    named = merchants.join(intervals, ["inner_zip", "archive"]).select(
        "id_comercio", "id_bandera", CHAIN, F.col("valid_from").alias("m_from"), F.col("valid_to").alias("m_to")
    )
    offers = (
        zip_item.join(intervals, ["inner_zip", "archive"])
        .join(named, ["id_comercio", "id_bandera"])
        .groupBy(EAN, CHAIN, F.greatest("valid_from", "m_from").alias("valid_from"), F.least("valid_to", "m_to").alias("valid_to"))
        .agg(F.min("p").alias("p"))
        .where(F.col("valid_from") < F.col("valid_to"))
    )
    offer = F.struct(F.col(CHAIN).alias("chain"), "p", "valid_from", "valid_to")
    by_day = _days(offers, last_day).groupBy("day", EAN).agg(F.sort_array(F.collect_list(offer)).alias("offers"))

    t = F.col("requested_at")
    live = F.filter("offers", lambda o: (o["valid_from"] <= t) & (t < o["valid_to"]))
    # Offers are ordered by chain and price, so the first of a chain is its cheapest.
    cheapest = F.filter("live", lambda o, i: (i == 0) | ~F.get("live", i - 1)["chain"].eqNullSafe(o["chain"]))
    per_item = (
        items.join(by_day, ["day", EAN])
        .select("request_id", "n_items", live.alias("live"))
        .select("request_id", "n_items", F.explode(cheapest).alias("o"))
        .select("request_id", "n_items", F.col("o.chain").alias(CHAIN), F.col("o.p").cast(TOTAL_DECIMAL).alias("m"))
    )
    return (
        per_item.groupBy("request_id", "n_items", CHAIN)
        .agg(F.sum("m").alias("t"), F.count(F.lit(1)).alias("found"))
        .where(F.col("found") == F.col("n_items"))
        .select(
            "request_id",
            CHAIN,
            round_total(F.col("t")).alias("total_carrito"),
            F.col("found").cast("long").alias("productos_encontrados"),
        )
    )
