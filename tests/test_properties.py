"""Laws the lookups obey, checked on the hand-made snapshot and its variants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gondola.functions.frames import conform, normalise_headers, union_feeds
from gondola.operators import lookup
from gondola.schema import PRICES_SCHEMA
from tests import fixtures as fx
from tests.fixtures import A, B, C


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def tables(spark):
    return fx.prices(spark), fx.merchants(spark)


def test_results_ignore_row_order_partitioning_and_repeats(tables):
    p, m = tables
    shuffled = p.unionByName(p.sample(0.5, seed=3)).repartition(7, F.rand(seed=11))
    m2 = m.unionByName(m).repartition(3)
    for basket in ([A], [A, B], [A, B, C]):
        assert rows(lookup.basket_comparison(shuffled, m2, basket)) == rows(lookup.basket_comparison(p, m, basket))
    assert rows(lookup.product_price_detail(shuffled, m2, A)) == rows(lookup.product_price_detail(p, m, A))
    assert rows(lookup.product_search(shuffled, "e")) == rows(lookup.product_search(p, "e"))


def test_adding_an_item_never_adds_a_chain(tables):
    p, m = tables
    for basket, extra in (([A], B), ([A, B], C), ([B], A)):
        before = {r[0] for r in rows(lookup.basket_comparison(p, m, basket))}
        after = {r[0] for r in rows(lookup.basket_comparison(p, m, [*basket, extra]))}
        assert after <= before


def test_one_item_basket_is_the_rounded_detail_minimum(tables):
    p, m = tables
    for ean in (A, B, C):
        detail = {}
        for chain, _, price in rows(lookup.product_price_detail(p, m, ean)):
            detail[chain] = min(price, detail.get(chain, price))
        basket = {r[0]: r[1] for r in rows(lookup.basket_comparison(p, m, [ean]))}
        assert basket == {k: round(v, 2) for k, v in detail.items()}


def test_frame_helpers_bind_by_name(spark):
    # Made-up files: same columns, different order and spelling, one lacking a column.
    f1 = spark.createDataFrame([("1", "x", "10.5")], [" ID_COMERCIO ", "Productos_Ean", "productos_precio_lista"])
    f2 = spark.createDataFrame([("y", "2")], ["productos_ean", "id_comercio"])
    u = union_feeds([normalise_headers(f1), None, normalise_headers(f2)])
    got = sorted(rows(conform(u, PRICES_SCHEMA).select("productos_ean", "id_comercio", "productos_precio_lista")))
    assert got == [("x", "1", 10.5), ("y", "2", None)]
    with pytest.raises(ValueError):
        union_feeds([None])
