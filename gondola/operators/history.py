"""Price history across daily archives.

Each archive is a full snapshot of its day.  These jobs compute per-archive
results for all archives in one pass (grouping by archive or feed day instead
of looping over days), so adding a week of archives adds tasks, not jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.prices import is_valid_price
from gondola.operators.chains import CHAIN, EAN, PRICE
from gondola.operators.lookup import TOTAL_DECIMAL, round_total
from gondola.operators.requests import unique_requests
from gondola.operators.skew import salted_join
from gondola.sources.extract import extract_merchants, extract_prices
from gondola.sources.feed import Feed

BRANCH_PRODUCT_KEY = ("id_comercio", "id_bandera", "id_sucursal", EAN)


def keyed_prices(prices: DataFrame) -> DataFrame:
    """Counting lines for per-branch prices: valid price and all four key parts present."""
    return prices.where(
        is_valid_price(PRICE) & F.col("id_comercio").isNotNull() & F.col("id_bandera").isNotNull()
        & F.col("id_sucursal").isNotNull() & F.col(EAN).isNotNull()
    )


def branch_min_prices(prices: DataFrame) -> DataFrame:
    return keyed_prices(prices).groupBy(*BRANCH_PRODUCT_KEY).agg(F.min(PRICE).alias("p"))


def price_changes_between_archives(old_prices: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Branch-product keys priced in both snapshots whose lowest price changed."""
    old = branch_min_prices(old_prices).withColumnRenamed("p", "old_price")
    new = branch_min_prices(new_prices).withColumnRenamed("p", "new_price")
    return (
        old.join(new, list(BRANCH_PRODUCT_KEY))
        .where(F.col("old_price") != F.col("new_price"))
        .withColumn("change_ratio", F.col("new_price") / F.col("old_price") - 1)
    )


def dated_chain_lines(feed: Feed, archive: str | None = None, eans: list[str] | None = None) -> DataFrame:
    """Counting lines of every archive (optionally of some EANs only) joined to that same archive's merchant names."""
    prices = extract_prices(feed, archive, lineage=("archive", "feed_date"), eans=eans)
    prices = prices.where(F.col(EAN).isNotNull() & is_valid_price(PRICE))
    merchants = chain_dimension_by_archive(extract_merchants(feed, archive, lineage=("archive",)))
    return prices.join(merchants, ["archive", "id_comercio", "id_bandera"])


def chain_dimension_by_archive(merchants: DataFrame) -> DataFrame:
    return (
        merchants.select("archive", "id_comercio", "id_bandera", CHAIN)
        .where(F.col("id_comercio").isNotNull() & F.col("id_bandera").isNotNull())
        .distinct()
    )


def chain_min_price_history(feed: Feed) -> DataFrame:
    """(feed_date, chain, EAN) → cheapest counting price, for every archive at once."""
    return (
        dated_chain_lines(feed)
        .groupBy("feed_date", CHAIN, EAN)
        .agg(F.min(PRICE).alias("precio_minimo"))
    )


def write_price_history(history: DataFrame, path: str) -> None:
    """Store the chain price history partitioned by feed day; several tasks write a large day, each a range of EANs."""
    history.repartitionByRange("feed_date", EAN).write.mode("errorifexists").partitionBy("feed_date").parquet(path)


def cheapest_price_history(history: DataFrame) -> DataFrame:
    return history.groupBy(EAN, "feed_date").agg(
        F.min("precio_minimo").alias("precio_minimo"),
        F.count(F.lit(1)).alias("chains"),
    )


def daily_basket_trend(feed: Feed, eans: list[str | None]) -> DataFrame:
    """Basket comparison for every archive, each with its own merchant names."""
    eans = list(eans or [])
    wanted = sorted({e for e in eans if e is not None})
    required = len(eans)
    ok = required > 0 and len(wanted) == required
    lines = dated_chain_lines(feed, eans=wanted)
    lines = lines.where(F.col(EAN).isin(wanted) if ok else F.lit(False))
    per_item = lines.groupBy("feed_date", CHAIN, EAN).agg(F.min(PRICE).cast(TOTAL_DECIMAL).alias("m"))
    return (
        per_item.groupBy("feed_date", CHAIN)
        .agg(F.sum("m").alias("t"), F.count(F.lit(1)).alias("productos_encontrados"))
        .where(F.col("productos_encontrados") == F.lit(required))
        .select("feed_date", CHAIN, round_total(F.col("t")).alias("total_carrito"), "productos_encontrados")
    )


def assortment_changes(old_chain_prices: DataFrame, new_chain_prices: DataFrame) -> DataFrame:
    """(chain, EAN) offered in exactly one of two snapshots: 'added' or 'dropped'."""
    old = old_chain_prices.select(CHAIN, EAN).distinct().withColumn("in_old", F.lit(True))
    new = new_chain_prices.select(CHAIN, EAN).distinct().withColumn("in_new", F.lit(True))
    cond = old[CHAIN].eqNullSafe(new[CHAIN]) & (old[EAN] == new[EAN])
    both = old.join(new, cond, "full_outer")
    return both.where(old["in_old"].isNull() | new["in_new"].isNull()).select(
        F.coalesce(old[CHAIN], new[CHAIN]).alias(CHAIN),
        F.coalesce(old[EAN], new[EAN]).alias(EAN),
        F.when(old["in_old"].isNull(), F.lit("added")).otherwise(F.lit("dropped")).alias("change"),
    )


def merchant_name_changes(feed: Feed) -> DataFrame:
    """Banner renames between consecutive archives holding the pair."""
    m = extract_merchants(feed, None, lineage=("archive", "feed_date"))
    names = (
        m.where(F.col("id_comercio").isNotNull() & F.col("id_bandera").isNotNull())
        .groupBy("id_comercio", "id_bandera", "archive")
        .agg(F.min("feed_date").alias("feed_date"), F.min(CHAIN).alias("name"))
    )
    # One row per pair and archive: the window only spans a banner's days.
    w = Window.partitionBy("id_comercio", "id_bandera").orderBy("feed_date", "archive")
    return (
        names.withColumn("old_name", F.lag("name").over(w))
        .withColumn("has_prev", F.lag(F.lit(1)).over(w).isNotNull())
        .where(F.col("has_prev") & ~F.col("old_name").eqNullSafe(F.col("name")))
        .select("id_comercio", "id_bandera", "feed_date", "old_name", F.col("name").alias("new_name"))
    )


def chain_price_index_history(history: DataFrame) -> DataFrame:
    """Per feed day and chain: mean ratio of its price to the day's cheapest chain, over shared EANs."""
    per_day = history.groupBy("feed_date", EAN).agg(
        F.min("precio_minimo").alias("best"), F.count(F.lit(1)).alias("n_chains")
    )
    shared = history.join(per_day, ["feed_date", EAN]).where(F.col("n_chains") >= 2)
    return shared.groupBy("feed_date", CHAIN).agg(
        F.avg(F.col("precio_minimo") / F.col("best")).alias("price_index"),
        F.count(F.lit(1)).alias("products"),
    )


def price_drop_alerts(details: DataFrame, cheapest: DataFrame) -> DataFrame:
    """When a product first became cheaper than on the day a user asked for it; one row per request with such a day.

    ``cheapest`` has the lowest price of every EAN and feed day.  The price asked for is that of the latest feed
    day up to the request's (in UTC).  A product's days form one list, which is searched once for each day
    on which it was asked for, however many users asked.
    """
    day = F.to_date(F.to_utc_timestamp("requested_at", F.current_timezone()))
    asked = unique_requests(details).where(F.col("ean").isNotNull()).select("request_id", F.col("ean").alias(EAN), day.alias("day"))
    days = cheapest.groupBy(EAN).agg(F.sort_array(F.collect_list(F.struct("feed_date", "precio_minimo"))).alias("days"))
    known = F.element_at(F.filter("days", lambda d: d["feed_date"] <= F.col("day")), -1)
    cheaper = F.get(F.filter("days", lambda d: (d["feed_date"] > F.col("day")) & (d["precio_minimo"] < F.col("asked_price"))), F.lit(0))
    drops = (
        asked.select(EAN, "day").distinct().join(days, EAN).where(F.get("days", F.lit(0))["feed_date"] <= F.col("day"))
        .withColumn("asked_price", known["precio_minimo"])
        .withColumn("drop", cheaper)
        .where(F.col("drop").isNotNull())
        .select(EAN, "day", "asked_price", F.col("drop.feed_date").alias("feed_date"), F.col("drop.precio_minimo").alias("new_price"))
    )
    return salted_join(asked, drops, [EAN, "day"], ["request_id"]).select("request_id", EAN, "asked_price", "feed_date", "new_price")


def daily_price_index(feed: Feed) -> DataFrame:
    """How prices moved from one archive to the next, chained into an index that starts at 100.

    The change is the geometric mean over all branches' products that have a price on both days.  Logarithms are
    summed as decimals, which gives the same sum in any order.
    """
    prices = keyed_prices(extract_prices(feed, lineage=("feed_date",))).groupBy(*BRANCH_PRODUCT_KEY, "feed_date").agg(F.min(PRICE).alias("p"))
    # One row per archive day; a window over a product's days holds no more of them.
    calendar = feed.members.select("feed_date").distinct()
    before = calendar.withColumn("previous", F.lag("feed_date").over(Window.orderBy("feed_date")))
    own_days = Window.partitionBy(*BRANCH_PRODUCT_KEY).orderBy("feed_date")
    moved = (
        prices.withColumns({"old_day": F.lag("feed_date").over(own_days), "old": F.lag("p").over(own_days)})
        .join(before, "feed_date")
        .where(F.col("old_day") == F.col("previous"))
        .groupBy("feed_date")
        .agg(F.count(F.lit(1)).alias("matched_prices"), F.sum(F.log(F.col("p") / F.col("old")).cast("decimal(28,16)")).alias("logs"))
    )
    mean = F.col("logs").cast("double") / F.col("matched_prices")
    so_far = F.sum(F.coalesce(mean, F.lit(0.0))).over(Window.orderBy("feed_date"))
    return calendar.join(moved, "feed_date", "left").select(
        "feed_date", F.coalesce("matched_prices", F.lit(0)).alias("matched_prices"), F.expm1(mean).alias("change"), (100 * F.exp(so_far)).alias("price_index")
    )
