"""The three lookups: product search, product price detail, basket comparison.

They run over a snapshot's ``prices`` and ``merchants`` tables (published
Parquet or computed from feed lines) and return lazy DataFrames with a fixed
schema, empty when the input asks for nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.text import like_contains_pattern, strip_text
from gondola.operators.chains import CHAIN, EAN, PRICE, counting_lines

DEFAULT_SEARCH_LIMIT = 30

# Basket totals are summed exactly in this decimal type, then rounded half up.
TOTAL_DECIMAL = "decimal(38,10)"


def _nulls_last_order(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def product_search(prices: DataFrame, text: str | None, limit: int = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """Distinct (EAN, description) pairs whose description contains ``text``.

    The text is stripped; '%' and '_' act as LIKE wildcards, a backslash is
    literal, letter case is ignored and accents are not.  Rows come ordered by
    description then EAN, and only the first ``limit`` are returned.
    """
    if limit is None:
        limit = DEFAULT_SEARCH_LIMIT
    if limit < 0:
        raise ValueError(f"limit must be at least 0, got {limit}")
    pairs = prices.select(EAN, "productos_descripcion")
    term = strip_text(text)
    if not term or limit == 0:
        return pairs.where(F.lit(False))
    hits = pairs.where(
        F.col(EAN).isNotNull() & F.col("productos_descripcion").ilike(like_contains_pattern(term))
    )
    return hits.distinct().orderBy(*_nulls_last_order("productos_descripcion", EAN)).limit(limit)


def product_catalogue(prices: DataFrame) -> DataFrame:
    """The distinct (EAN, description) pairs of all price lines; ``product_search`` finds the same in them."""
    return prices.select(EAN, "productos_descripcion").dropna().distinct()


def product_price_detail(prices: DataFrame, merchants: DataFrame, ean: str | None) -> DataFrame:
    """One EAN's cheapest counting price per (chain, description), cheapest first."""
    if ean is not None and not isinstance(ean, str):
        raise TypeError("ean must be a string")
    lines = prices.where(F.col(EAN) == F.lit(ean)) if ean is not None else prices.where(F.lit(False))
    return (
        counting_lines(lines, merchants)
        .groupBy(CHAIN, "productos_descripcion")
        .agg(F.min(PRICE).alias("precio_minimo"))
        .orderBy(*_nulls_last_order("precio_minimo", CHAIN, "productos_descripcion"))
    )


def round_total(total: Column) -> Column:
    """Exact decimal total rounded half up to cents, returned as double."""
    return F.round(total, 2).cast("double")


def basket_comparison(
    prices: DataFrame, merchants: DataFrame, eans: list[str | None], dedupe: bool = False
) -> DataFrame:
    """Chains stocking every basket item, by total of their per-item minima.

    Without ``dedupe`` the basket must list each EAN once and hold no NULL:
    the required count is the list length while the found count is distinct,
    so a repeat or a NULL leaves no chain.  With ``dedupe`` the list is first
    reduced to its distinct non-NULL EANs.
    """
    eans = list(eans or [])
    if any(e is not None and not isinstance(e, str) for e in eans):
        raise TypeError("basket EANs must be strings")
    wanted = sorted({e for e in eans if e is not None})
    required = len(wanted) if dedupe else len(eans)
    lines = prices.where(F.col(EAN).isin(wanted)) if wanted else prices.where(F.lit(False))
    per_item = (
        counting_lines(lines, merchants)
        .groupBy(CHAIN, EAN)
        .agg(F.min(PRICE).cast(TOTAL_DECIMAL).alias("item_min"))
    )
    per_chain = per_item.groupBy(CHAIN).agg(
        F.sum("item_min").alias("total"),
        F.count(F.lit(1)).alias("productos_encontrados"),
    )
    return (
        per_chain.where((F.col("productos_encontrados") == F.lit(required)) & F.lit(required > 0))
        .select(
            CHAIN,
            round_total(F.col("total")).alias("total_carrito"),
            F.col("productos_encontrados").cast("long").alias("productos_encontrados"),
        )
        .orderBy(*_nulls_last_order("total_carrito", CHAIN))
    )


BRANCH_KEY = ("id_comercio", "id_bandera", "id_sucursal")


def store_basket_comparison(prices: DataFrame, merchants: DataFrame, eans: list[str | None]) -> DataFrame:
    """Single branches stocking every basket item, by total of their own cheapest prices.

    Same counting rules as ``basket_comparison`` (valid price, known merchant
    pair, a repeated or NULL item leaves no branch), but the basket is priced
    per branch - the store a shopper actually walks into - instead of pooling
    all branches of a chain.  Lines without a branch ID are left out.
    """
    eans = list(eans or [])
    if any(e is not None and not isinstance(e, str) for e in eans):
        raise TypeError("basket EANs must be strings")
    wanted = sorted({e for e in eans if e is not None})
    required = len(eans)
    lines = prices.where(F.col(EAN).isin(wanted)) if wanted else prices.where(F.lit(False))
    lines = lines.where(F.col("id_sucursal").isNotNull())
    per_item = (
        counting_lines(lines, merchants)
        .groupBy(*BRANCH_KEY, CHAIN, EAN)
        .agg(F.min(PRICE).cast(TOTAL_DECIMAL).alias("item_min"))
    )
    per_store = per_item.groupBy(*BRANCH_KEY, CHAIN).agg(
        F.sum("item_min").alias("total"), F.count(F.lit(1)).alias("productos_encontrados")
    )
    return (
        per_store.where((F.col("productos_encontrados") == F.lit(required)) & F.lit(required > 0))
        .select(
            *BRANCH_KEY,
            CHAIN,
            round_total(F.col("total")).alias("total_carrito"),
            F.col("productos_encontrados").cast("long").alias("productos_encontrados"),
        )
        .orderBy(*_nulls_last_order("total_carrito", CHAIN, *BRANCH_KEY))
    )
