"""Current prices per branch and product, merged archive by archive.

The table holds one row per (id_comercio, id_bandera, id_sucursal, EAN) with
the lowest valid list price of the newest feed day that priced the key.
Merging keeps, per key, the row of the later feed day, so an archive that
lands late never overwrites a newer day, and merging the same archive again
changes nothing.  Each merge writes a new table version (see
``gondola.plans.versions``), which also cuts the lineage between merges.
Versions are stored in buckets of the key, so a merge shuffles the new
lines only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.operators.history import BRANCH_PRODUCT_KEY, keyed_prices
from gondola.plans.versions import latest_version, read_latest, stored_buckets, write_version

PRICE = "productos_precio_lista"
COLUMNS = (*BRANCH_PRODUCT_KEY, PRICE, "feed_date")
# A new table gets a bucket for each so many keys of its first merge, and some to start with.
KEYS_PER_BUCKET, LEAST_BUCKETS = 2_000_000, 8


def newest_per_key(rows: DataFrame) -> DataFrame:
    """Per key, the lowest price of the greatest feed_date.

    The day's lowest price comes first, so that both steps aggregate plain
    numbers and dates, which hash; picking whole rows would sort all lines.
    """
    daily = rows.groupBy(*BRANCH_PRODUCT_KEY, "feed_date").agg(F.min(PRICE).alias(PRICE))
    return daily.groupBy(*BRANCH_PRODUCT_KEY).agg(
        F.max_by(PRICE, "feed_date").alias(PRICE), F.max("feed_date").alias("feed_date")
    )


def upsert_current_prices(spark: SparkSession, table_root: str, prices: DataFrame, buckets: int | None = None) -> str:
    """Merge cleaned price lines (with feed_date) into the current-prices table; returns the new version.

    ``buckets`` counts when the table is new; by default it follows from the number of keys.
    """
    incoming = newest_per_key(keyed_prices(prices))
    return merge_by_key(spark, table_root, incoming, (PRICE, "feed_date"), _newer_price, buckets)


def _newer_price(old: Column, new: Column) -> Column:
    """Of two (price, feed_date) of a key, that of the later day; of the same day, the lower price."""
    newer = (new["feed_date"] > old["feed_date"]) | ((new["feed_date"] == old["feed_date"]) & (new[PRICE] < old[PRICE]))
    return F.when(old[PRICE].isNull() | newer, new).otherwise(old)


def merge_by_key(
    spark: SparkSession, root: str, incoming: DataFrame, values: tuple[str, ...], merged: Callable[[Column, Column], Column], buckets: int | None
) -> str:
    """Write a new version of the table at ``root`` with ``incoming`` (one row for each branch and product) merged in.

    ``merged`` combines the stored and the incoming values of a key, both structs of ``values``; the fields of one that a
    key lacks are NULL.  The stored table is read bucket by bucket and not shuffled.
    """
    keys, latest = list(BRANCH_PRODUCT_KEY), latest_version(spark, root)
    if latest is not None:
        stored = read_latest(spark, root)
        buckets = stored_buckets(spark, root)
        new = incoming.select(*keys, *[F.col(v).alias(f"new_{v}") for v in values])
        sides = (F.struct(*[F.col(f"{side}{v}").alias(v) for v in values]) for side in ("", "new_"))
        both = stored.join(new.hint("merge"), keys, "full_outer").withColumn("merged", merged(*sides))
        keep = F.when(F.col(f"new_{values[0]}").isNull(), F.struct(*values)).otherwise(F.col("merged"))
        incoming = both.select(*keys, keep.alias("kept")).select(*keys, "kept.*")
    elif buckets is None:
        buckets = incoming.count() // KEYS_PER_BUCKET + LEAST_BUCKETS
    return write_version(incoming, root, 0 if latest is None else latest[0] + 1, bucket_keys=keys, buckets=buckets)


def current_prices(spark: SparkSession, table_root: str) -> DataFrame:
    df = read_latest(spark, table_root)
    if df is None:
        raise FileNotFoundError(f"no current-prices table under {table_root}")
    return df.select(*COLUMNS)
