"""The one or two chains that together sell a whole basket most cheaply.

Equal baskets are answered once, whatever the order of their items.  Each basket becomes one row with the offers
for all its items, so the chains are compared within a task and only choices that may be the cheapest leave it;
their totals are then summed exactly.  One chain of a choice must sell the item that the fewest chains
have: only those chains are paired with the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gondola.operators.chains import CHAIN, EAN
from gondola.operators.lookup import TOTAL_DECIMAL, round_total
from gondola.operators.requests import unique_requests, valid_basket
from gondola.operators.skew import salted_join
from gondola.plans.storage import staged

# Pairs of chains whose totals are held at once.
PAIRS_AT_ONCE = 1 << 20
CHOICES = pa.schema([("basket", pa.int64()), ("chains", pa.list_(pa.int32())), ("prices", pa.list_(pa.float64()))])


def _near(total: float) -> float:
    """Above every total that may round to the same cents as ``total`` or fewer, whatever floating point lost."""
    return total + 0.011 + total * 1e-9


def cheap_choices(sellers: np.ndarray, chains: np.ndarray, prices: np.ndarray) -> Iterator[tuple[list[int], np.ndarray]]:
    """The choices of one or two chains that may be a basket's cheapest, each with its price for every item.

    ``chains`` and ``prices`` are the offers item by item, ``sellers`` tells how many each item has.  The single chains that
    may be the cheapest one are always among the choices.  Pairs in which one chain is never the cheaper one are not.
    """
    names, place = np.unique(chains, return_inverse=True)
    offers = np.full((len(sellers), len(names)), np.inf)
    offers[np.repeat(np.arange(len(sellers)), sellers), place] = prices
    single = offers.sum(axis=0)
    for a in np.flatnonzero(single < _near(single.min())):
        yield [names[a]], offers[:, a]
    pivots = np.flatnonzero(np.isfinite(offers[np.argmin(sellers)]))
    step = max(1, PAIRS_AT_ONCE // len(names))
    for some in (pivots[i : i + step] for i in range(0, len(pivots), step)):
        totals = sum(np.minimum.outer(item[some], item) for item in offers)
        first, other = np.nonzero(totals < _near(min(totals.min(), single.min())))
        one, two = offers[:, some[first]], offers[:, other]
        useful = (one < two).any(axis=0) & (two < one).any(axis=0)
        for a, b in zip(some[first[useful]], other[useful]):
            yield sorted((names[a], names[b])), np.minimum(offers[:, a], offers[:, b])


def _choices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch["items"]
        offers = items.values
        chains, prices = (offers.values.field(name).to_numpy() for name in ("chain", "price"))
        bounds, starts = items.offsets.to_numpy(), offers.offsets.to_numpy()
        rows = []
        for basket, a, b in zip(batch["basket"].to_pylist(), bounds, bounds[1:]):
            own = slice(starts[a], starts[b])
            rows += [(basket, *choice) for choice in cheap_choices(np.diff(starts[a : b + 1]), chains[own], prices[own])]
        if rows:
            yield pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), CHOICES)], schema=CHOICES)


def two_stop_baskets(requests: DataFrame, chain_prices: DataFrame) -> DataFrame:
    """Each logged basket's cheapest choice of at most two chains that offer all of it between them.

    Returns request_id, chains (names in order, NULL last), total_carrito and one_stop_total, the cost in the cheapest
    single chain with every item.  One chain is preferred to two of equal cost.  Baskets that
    are empty, repeat an item or hold a NULL get no row, nor do those that no two chains cover.
    """
    asked = unique_requests(requests).where(valid_basket(F.col("eans"))).select("request_id", F.array_sort("eans").alias("eans"))
    baskets = staged(asked.groupBy("eans").agg(F.min("request_id").alias("basket")), "distinct-baskets")
    chain_prices = staged(chain_prices, "chain-prices")
    # Chains are numbered in the order of their names.  A name that is NULL comes last and is a chain like any other.
    numbered = chain_prices.select(F.col(CHAIN).alias("name")).distinct()
    numbered = staged(numbered.withColumn("chain", F.row_number().over(Window.orderBy(F.col("name").asc_nulls_last())) - 1), "chain-numbers")
    offers = (
        chain_prices.join(F.broadcast(numbered), F.col(CHAIN).eqNullSafe(F.col("name")))
        .groupBy(F.col(EAN).alias("ean"))
        .agg(F.collect_list(F.struct("chain", F.col("precio_minimo").alias("price"))).alias("offers"))
    )
    items = baskets.select("basket", F.size("eans").alias("n_items"), F.explode("eans").alias("ean"))
    sold = salted_join(items, offers, ["ean"], ["basket"]).groupBy("basket", "n_items").agg(F.collect_list("offers").alias("items"))
    whole = sold.where(F.size("items") == F.col("n_items")).select("basket", "items")
    total = F.aggregate("prices", F.lit(0).cast(TOTAL_DECIMAL), lambda t, x: (t + x.cast(TOTAL_DECIMAL)).cast(TOTAL_DECIMAL))
    choices = (
        whole.mapInArrow(_choices, "basket long, chains array<int>, prices array<double>")
        .select("basket", round_total(total).alias("cost"), "chains")
        .where("cost is not null")
    )
    best = choices.groupBy("basket").agg(
        F.min(F.struct("cost", F.size("chains").alias("stops"), "chains")).alias("best"),
        F.min(F.when(F.size("chains") == 1, F.col("cost"))).alias("one_stop_total"),
    )
    names = numbered.agg(F.sort_array(F.collect_list(F.struct("chain", "name"))).alias("names"))
    answers = (
        baskets.join(best, "basket")
        .crossJoin(F.broadcast(names))
        .select(
            "eans",
            F.transform("best.chains", lambda i: F.get("names", i)["name"]).alias("chains"),
            F.col("best.cost").alias("total_carrito"),
            "one_stop_total",
        )
    )
    return asked.join(answers, "eans").select("request_id", "chains", "total_carrito", "one_stop_total")
