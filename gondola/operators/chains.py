"""Chains and their prices.

A price line belongs to a *chain* through the merchant row with equal
``(id_comercio, id_bandera)`` (plain equality, so NULL IDs never match).  The
chain is that row's ``comercio_bandera_nombre``: banners that share a name
are pooled and a NULL name is one chain of its own.  A line *counts* when its
EAN is not NULL and its list price is a number greater than zero.

The merchant side is reduced to distinct (pair, name) rows first.  That keeps
repeated merchant lines from multiplying price lines and makes it a small
dimension (one row per banner) that the planner broadcasts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.prices import is_valid_price

CHAIN = "comercio_bandera_nombre"
EAN = "productos_ean"
PRICE = "productos_precio_lista"


def chain_dimension(merchants: DataFrame) -> DataFrame:
    """Distinct (id_comercio, id_bandera, chain) with both IDs present."""
    return (
        merchants.select("id_comercio", "id_bandera", CHAIN)
        .where(F.col("id_comercio").isNotNull() & F.col("id_bandera").isNotNull())
        .distinct()
    )


def priced_lines(prices: DataFrame) -> DataFrame:
    """Lines with a usable EAN and list price."""
    return prices.where(F.col(EAN).isNotNull() & is_valid_price(PRICE))


def with_chain(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Attach the chain to each price line whose merchant pair is known."""
    return prices.join(chain_dimension(merchants), ["id_comercio", "id_bandera"], "inner")


def counting_lines(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Price lines that count for chain queries, with their chain."""
    return with_chain(priced_lines(prices), merchants)


def chain_min_prices(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Cheapest counting price and distinct branch count per (chain, EAN).

    Two-stage aggregation: Spark combines per map task before shuffling, so
    a hot EAN or a chain with a third of all lines only ships partial minima.
    """
    return counting_lines(prices, merchants).groupBy(CHAIN, EAN).agg(
        F.min(PRICE).alias("precio_minimo"),
        F.count_distinct("id_sucursal").alias("branches"),
    )


def chain_min_price(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """(chain, EAN, precio_minimo) without the branch count."""
    return counting_lines(prices, merchants).groupBy(CHAIN, EAN).agg(F.min(PRICE).alias("precio_minimo"))


def cheapest_chain_per_product(chain_prices: DataFrame) -> DataFrame:
    """Per EAN, every chain at the lowest chain price (ties kept), and how many chains sell it."""
    per_ean = chain_prices.groupBy(EAN).agg(
        F.min("precio_minimo").alias("best"),
        F.count(F.lit(1)).alias("chains_offering"),
    )
    return (
        chain_prices.join(per_ean, EAN)
        .where(F.col("precio_minimo") == F.col("best"))
        .select(EAN, CHAIN, "precio_minimo", "chains_offering")
    )


def product_chain_coverage(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per EAN, distinct chains (NULL counts as one) and distinct complete branch triples."""
    lines = counting_lines(prices, merchants)
    branch = F.when(
        F.col("id_sucursal").isNotNull(),
        F.struct("id_comercio", "id_bandera", "id_sucursal"),
    )
    # A NULL chain name is one chain: count names through a non-null struct wrapper.
    return lines.groupBy(EAN).agg(
        F.count_distinct(F.struct(F.col(CHAIN))).alias("chains"),
        F.count_distinct(branch).alias("branches"),
    )


def price_spread_per_product(chain_prices: DataFrame) -> DataFrame:
    """EANs sold by at least two chains: lowest and highest chain price and their ratio."""
    return (
        chain_prices.groupBy(EAN)
        .agg(
            F.count(F.lit(1)).alias("chains"),
            F.min("precio_minimo").alias("min_price"),
            F.max("precio_minimo").alias("max_price"),
        )
        .where(F.col("chains") >= 2)
        .withColumn("spread_ratio", F.col("max_price") / F.col("min_price"))
    )


def chain_price_index(chain_prices: DataFrame) -> DataFrame:
    """Mean ratio of a chain's price to the cheapest chain's, over EANs it shares."""
    per_ean = chain_prices.groupBy(EAN).agg(
        F.min("precio_minimo").alias("best"), F.count(F.lit(1)).alias("n_chains")
    )
    shared = chain_prices.join(per_ean, EAN).where(F.col("n_chains") >= 2)
    return shared.groupBy(CHAIN).agg(
        F.avg(F.col("precio_minimo") / F.col("best")).alias("price_index"),
        F.count(F.lit(1)).alias("products"),
    )


def split_basket_cost(chain_prices: DataFrame, eans: list[str]) -> DataFrame:
    """Per listed EAN, the cheapest chain price over all chains and the chain holding it.

    Ties go to the smallest name; the NULL chain wins only when alone.
    """
    wanted = sorted({e for e in eans if e is not None})
    rows = chain_prices.where(F.col(EAN).isin(wanted) if wanted else F.lit(False))
    best = F.min_by(
        F.struct(F.col("precio_minimo"), F.col(CHAIN).isNull().alias("null_chain"), F.col(CHAIN)),
        F.struct(F.col("precio_minimo"), F.col(CHAIN).isNull(), F.col(CHAIN)),
    )
    return rows.groupBy(EAN).agg(best.alias("b")).select(
        EAN, F.col(f"b.{CHAIN}").alias(CHAIN), F.col("b.precio_minimo").alias("precio_minimo")
    )


def promotion_summary(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per chain: counting lines, lines with a first promotion below list, mean discount depth."""
    promo = F.col("productos_precio_unitario_promo1")
    is_promo = is_valid_price(promo) & (promo < F.col(PRICE))
    depth = F.when(is_promo, 1 - promo / F.col(PRICE))
    return counting_lines(prices, merchants).groupBy(CHAIN).agg(
        F.count(F.lit(1)).alias("counting_lines"),
        F.count(depth).alias("promo_lines"),
        F.avg(depth).alias("mean_discount"),
    )


def chain_product_counts(prices: DataFrame, merchants: DataFrame) -> DataFrame:
    """Per chain: joined lines, distinct valid products, distinct complete branch triples."""
    joined = with_chain(prices, merchants)
    valid_ean = F.when(F.col(EAN).isNotNull() & is_valid_price(PRICE), F.col(EAN))
    branch = F.when(F.col("id_sucursal").isNotNull(), F.struct("id_comercio", "id_bandera", "id_sucursal"))
    return joined.groupBy(CHAIN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(valid_ean).alias("products"),
        F.count_distinct(branch).alias("branches"),
    )


def chain_pair_overlap(chain_prices: DataFrame) -> DataFrame:
    """Shared EANs and Jaccard overlap for every pair of (non-NULL) chains.

    EANs are first grouped by the exact set of chains offering them, so the
    pair expansion runs once per distinct chain set, not once per EAN; its
    width is bounded by the number of chains (a dimension), never by lines.
    """
    offers = chain_prices.where(F.col(CHAIN).isNotNull()).select(CHAIN, EAN)
    sizes = offers.groupBy(CHAIN).agg(F.count(F.lit(1)).alias("n"))
    signatures = (
        offers.groupBy(EAN)
        .agg(F.array_sort(F.collect_set(CHAIN)).alias("chain_set"))
        .groupBy("chain_set")
        .agg(F.count(F.lit(1)).alias("eans"))
    )
    a = signatures.select("chain_set", "eans", F.posexplode("chain_set").alias("ia", "chain_a"))
    pairs = a.select(
        "eans",
        "chain_a",
        F.explode(F.slice("chain_set", F.col("ia") + 2, F.size("chain_set"))).alias("chain_b"),
    )
    shared = pairs.groupBy("chain_a", "chain_b").agg(F.sum("eans").alias("shared"))
    sa = sizes.select(F.col(CHAIN).alias("chain_a"), F.col("n").alias("na"))
    sb = sizes.select(F.col(CHAIN).alias("chain_b"), F.col("n").alias("nb"))
    return (
        shared.join(sa, "chain_a")
        .join(sb, "chain_b")
        .select(
            "chain_a",
            "chain_b",
            F.col("shared").cast("long").alias("shared"),
            (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"),
        )
    )


def approx_distinct_products_per_chain(prices: DataFrame, merchants: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct counting EANs per chain (mergeable, one pass)."""
    return counting_lines(prices, merchants).groupBy(CHAIN).agg(
        F.approx_count_distinct(EAN, rsd).cast("double").alias("products_estimate")
    )


def approx_price_quantiles_per_product(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per EAN, exact line count and sketch-based median and 90th percentile of valid list prices.

    ``percentile_approx`` keeps a mergeable quantile sketch per EAN, so hot
    EANs combine map-side; its rank error is at most n/accuracy.
    """
    return priced_lines(prices).groupBy(EAN).agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx(PRICE, [0.5, 0.9], accuracy).alias("q"),
    ).select(EAN, "lines", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def price_outliers(prices: DataFrame, merchants: DataFrame, factor: float = 5.0, accuracy: int = 10000) -> DataFrame:
    """Counting lines priced more than ``factor`` times above or below their EAN's median.

    The median per EAN is a mergeable quantile sketch over all valid lines
    (rank error at most n/accuracy, exact up to ``accuracy`` lines), so
    typing slips in retailer files - a missing decimal point, a price per
    gram - stand out without sorting any EAN's lines in one task.  The
    line-to-median join is salted: a hot EAN is spread over many tasks.
    """
    from gondola.operators.skew import salted_join

    medians = priced_lines(prices).groupBy(EAN).agg(
        F.percentile_approx(PRICE, 0.5, accuracy).alias("median_price")
    )
    lines = counting_lines(prices, merchants)
    joined = salted_join(lines, medians, [EAN], ["id_comercio", "id_bandera", "id_sucursal"])
    ratio = F.col(PRICE) / F.col("median_price")
    return joined.where((ratio > factor) | (ratio < 1.0 / factor)).select(
        CHAIN,
        "id_comercio",
        "id_bandera",
        "id_sucursal",
        EAN,
        "productos_descripcion",
        PRICE,
        "median_price",
        ratio.alias("ratio"),
    )
