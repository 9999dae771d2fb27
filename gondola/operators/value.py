"""Products ranked by price per kilo, litre or piece.

The pack size is read from the description, such as ``Leche Entera 1,5 L``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.chains import CHAIN, EAN
from gondola.operators.requests import product_detail_minima, search_matches, search_term_frequency
from gondola.plans.storage import staged

# Units as written in descriptions: the unit that prices are compared in, and how many of the written ones it holds.
UNITS = {
    "g": ("kg", 1000), "gr": ("kg", 1000), "grs": ("kg", 1000), "kg": ("kg", 1),
    "ml": ("l", 1000), "cc": ("l", 1000), "l": ("l", 1), "lt": ("l", 1),
    "u": ("u", 1), "un": ("u", 1),
}
PACK_SIZE = rf"(?i)(?<![\p{{L}}\p{{N}}.,])([0-9]+(?:[.,][0-9]+)?)(?U:\s*)({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}])"


def with_pack_size(products: DataFrame, description: str = "productos_descripcion") -> DataFrame:
    """``products`` whose description states a pack size, with ``unit``, ``size`` and ``per_unit``.

    The last size counts.  ``size`` is in the written unit, of which ``per_unit`` make one ``unit``.
    """
    last = lambda group: F.try_element_at(F.regexp_extract_all(description, F.lit(PACK_SIZE), F.lit(group)), F.lit(-1))
    written = F.lower(last(2))
    known = F.create_map(*[F.lit(x) for name, (unit, n) in UNITS.items() for x in (name, unit)])
    parts = F.create_map(*[F.lit(x) for name, (unit, n) in UNITS.items() for x in (name, n)])
    return products.withColumns(
        {"unit": known[written], "size": F.replace(last(1), F.lit(","), F.lit(".")).try_cast("decimal(28,10)"), "per_unit": parts[written]}
    ).where("size > 0")


def unit_price(price: str, size: str, per_unit: str) -> Column:
    """The exact price of a whole unit, rounded half up to cents: half cents are counted in whole numbers."""
    half_cents = F.expr(f"(try_cast({price} as decimal(28,8)) * cast({per_unit} * 200 as decimal(7,0))) div {size}")
    return F.floor((half_cents + 1) / 2) / 100


def best_value_search(searches: DataFrame, prices: DataFrame, merchants: DataFrame, limit: int = 30) -> DataFrame:
    """For every phrase that users search for, the ``limit`` best values among matching products, for each unit.

    Returns phrase, unit, result_rank, productos_ean, the chain that sells it so cheaply, and precio_unitario.
    Products without a pack size in their description can't be compared and are left out.
    """
    offers = with_pack_size(product_detail_minima(prices, merchants)).withColumn("precio_unitario", unit_price("precio_minimo", "size", "per_unit"))
    cheapest = F.struct("precio_unitario", F.col(CHAIN).isNull().alias("unnamed"), CHAIN)
    products = staged(offers.groupBy(EAN, "productos_descripcion", "unit").agg(F.min(cheapest).alias("offer")), "unit-prices")
    matches = search_matches(search_term_frequency(searches), products)
    best = matches.join(products, [EAN, "productos_descripcion"]).groupBy("term", "unit", EAN).agg(F.min("offer").alias("offer"))
    # Spark keeps the first rows of each partition before it sorts a phrase's matches in one place.
    order = Window.partitionBy("term", "unit").orderBy("offer.precio_unitario", EAN)
    return (
        best.withColumn("result_rank", F.row_number().over(order))
        .where(F.col("result_rank") <= limit)
        .select(F.col("term").alias("phrase"), "unit", "result_rank", EAN, f"offer.{CHAIN}", "offer.precio_unitario")
    )
