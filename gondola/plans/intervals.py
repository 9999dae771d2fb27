"""Price history of every branch and product as validity intervals.

The stored table has one row for each branch and product with its intervals in order: a price and the feed days on
which it was seen.  Keeping the days lets an archive that lands late split an interval, extend it or
join two, so archives may be merged in any order, and more than once, with the same outcome.  Days on
which a key has no usable price end nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.operators.history import BRANCH_PRODUCT_KEY, keyed_prices
from gondola.plans.upsert import PRICE, merge_by_key
from gondola.plans.versions import read_latest


def _observations(intervals: Column) -> Column:
    """(day, price) of every day on which a price was seen."""
    each = lambda i: F.transform(i["days"], lambda d: F.struct(d.alias("day"), i["price"].alias("price")))
    return F.flatten(F.transform(F.coalesce(intervals, F.array()), each))


def _intervals(observations: Column) -> Column:
    """Intervals (price, days) from (day, price) in any order; of several prices of a day the lowest counts."""
    # Each step works on the only element of an array, so that Spark computes the step before it once.
    once = lambda value, step: F.transform(F.array(value), step)[0]
    first_of_day = lambda seen: F.filter(seen, lambda o, i: (i == 0) | (F.get(seen, i - 1)["day"] != o["day"]))

    def runs(seen: Column) -> Column:
        changes = F.filter(
            F.sequence(F.lit(0), F.size(seen) - 1), lambda i: (i == 0) | (F.get(seen, i - 1)["price"] != F.get(seen, i)["price"])
        )
        return once(changes, lambda starts: F.transform(starts, lambda s, k: run(seen, s, F.coalesce(F.get(starts, k + 1), F.size(seen)))))

    def run(seen: Column, start: Column, end: Column) -> Column:
        days = F.transform(F.slice(seen, start + 1, end - start), lambda o: o["day"])
        return F.struct(F.get(seen, start)["price"].alias("price"), days.alias("days"))

    return once(once(F.array_sort(observations), first_of_day), runs)


def _merged(old: Column, new: Column) -> Column:
    """Stored and incoming intervals of a key as one list; a single later interval only extends the list or its last element."""
    last, first = F.get(old, F.size(old) - 1), F.get(new, F.lit(0))
    later = (F.size(new) == 1) & (F.get(first["days"], F.lit(0)) > F.get(last["days"], F.size(last["days"]) - 1))
    longer = F.struct(last["price"].alias("price"), F.concat(last["days"], first["days"]).alias("days"))
    return (
        F.when(old.isNull(), new)
        .when(later & (first["price"] == last["price"]), F.concat(F.slice(old, F.lit(1), F.size(old) - 1), F.array(longer)))
        .when(later, F.concat(old, new))
        .otherwise(_intervals(F.concat(_observations(old), _observations(new))))
    )


def merge_prices(spark: SparkSession, table_root: str, prices: DataFrame, buckets: int | None = None) -> str:
    """Merge cleaned price lines (with feed_date) of one or more archives into the history; returns the new version.

    ``buckets`` counts when the table is new; by default it follows from the number of keys.
    """
    daily = keyed_prices(prices).groupBy(*BRANCH_PRODUCT_KEY, "feed_date").agg(F.min(PRICE).alias("price"))
    # A list holds one element for each feed day merged at once.
    seen = daily.groupBy(*BRANCH_PRODUCT_KEY).agg(F.collect_list(F.struct(F.col("feed_date").alias("day"), "price")).alias("seen"))
    first = F.get("seen", F.lit(0))
    single = F.array(F.struct(first["price"].alias("price"), F.array(first["day"]).alias("days")))
    intervals = F.when(F.size("seen") == 1, single).otherwise(_intervals(F.col("seen")))
    incoming = seen.select(*BRANCH_PRODUCT_KEY, intervals.alias("intervals"))
    merged = lambda old, new: F.struct(_merged(old["intervals"], new["intervals"]).alias("intervals"))
    return merge_by_key(spark, table_root, incoming, ("intervals",), merged, buckets)


def price_intervals(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per interval: the key, its price, valid_from, last_seen and valid_to (NULL for a key's latest)."""
    table = read_latest(spark, table_root)
    if table is None:
        raise FileNotFoundError(f"no price history under {table_root}")
    rows = table.select(*BRANCH_PRODUCT_KEY, "intervals", F.posexplode("intervals").alias("i", "interval"))
    return rows.select(
        *BRANCH_PRODUCT_KEY,
        F.col("interval.price").alias(PRICE),
        F.col("interval.days")[0].alias("valid_from"),
        F.element_at("interval.days", -1).alias("last_seen"),
        F.get("intervals", F.col("i") + 1)["days"][0].alias("valid_to"),
    )


def prices_on(spark: SparkSession, table_root: str, day: str) -> DataFrame:
    """The price of every branch and product on ``day`` (``yyyy-mm-dd``): the one last seen by then."""
    on = F.lit(day).cast("date")
    live = price_intervals(spark, table_root).where((F.col("valid_from") <= on) & (F.col("valid_to").isNull() | (F.col("valid_to") > on)))
    return live.select(*BRANCH_PRODUCT_KEY, PRICE)
