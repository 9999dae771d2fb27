"""The three lookups on the hand-made snapshot, compared in order."""

from __future__ import annotations

import pytest

from gondola.operators import lookup
from tests import fixtures as fx
from tests.fixtures import A, B, C, E


@pytest.fixture(scope="module")
def tables(spark):
    return fx.prices(spark), fx.merchants(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_basket_pools_names_ignores_promotions_and_orders_ties(tables):
    p, m = tables
    assert rows(lookup.basket_comparison(p, m, [A, B])) == [
        ("Beta", 135.00, 2),
        ("Alfa", 140.75, 2),
        (None, 140.75, 2),
    ]


def test_single_item_basket_drops_orphans_and_invalid_prices(tables):
    p, m = tables
    assert rows(lookup.basket_comparison(p, m, [A])) == [
        (None, 70.75, 1),
        ("Beta", 80.00, 1),
        ("Alfa", 90.50, 1),
        ("Alfa Express", 95.00, 1),
    ]


def test_basket_completeness_and_leading_zeros(tables):
    p, m = tables
    assert rows(lookup.basket_comparison(p, m, [A, B, C])) == [("Alfa", 160.75, 3)]
    assert rows(lookup.basket_comparison(p, m, [A, E])) == []


def test_repeated_or_empty_basket(tables):
    p, m = tables
    assert rows(lookup.basket_comparison(p, m, [A, A])) == []
    assert rows(lookup.basket_comparison(p, m, [A, None])) == []
    assert rows(lookup.basket_comparison(p, m, [A, A, None], dedupe=True)) == rows(
        lookup.basket_comparison(p, m, [A])
    )
    empty = lookup.basket_comparison(p, m, [])
    assert rows(empty) == [] and empty.columns == ["comercio_bandera_nombre", "total_carrito", "productos_encontrados"]


def test_basket_rejects_non_string_eans(tables):
    p, m = tables
    with pytest.raises(TypeError):
        lookup.basket_comparison(p, m, [7790000000011])


def test_detail_keeps_description_variants(tables):
    p, m = tables
    assert rows(lookup.product_price_detail(p, m, A)) == [
        (None, "Leche Entera 1L", 70.75),
        ("Beta", "Leche Entera 1L", 80.00),
        ("Beta", "Leche entera 1 lt", 85.00),
        ("Alfa", "Leche Entera 1L", 90.50),
        ("Alfa Express", "LECHE ENTERA 1L", 95.00),
    ]
    assert rows(lookup.product_price_detail(p, m, None)) == []
    assert rows(lookup.product_price_detail(p, m, "nope")) == []


@pytest.mark.parametrize(
    "text, expected",
    [
        ("leche", [(A, "LECHE ENTERA 1L"), (A, "Leche Entera 1L"), (A, "Leche entera 1 lt")]),
        ("CAFÉ", [(B, "Café Molido")]),
        ("caf_", [(B, "Cafe Molido"), (B, "Café Molido")]),
        ("100%", [(C, "Jugo 100% naranja"), (E, "Jugo 1000 ml")]),
        ("entera leche", []),
        ("  \tleche\n", [(A, "LECHE ENTERA 1L"), (A, "Leche Entera 1L"), (A, "Leche entera 1 lt")]),
        ("", []),
        (None, []),
        ("   ", []),
    ],
)
def test_search(tables, text, expected):
    p, _ = tables
    assert rows(lookup.product_search(p, text)) == expected


def test_search_limit_and_backslash(tables, spark):
    p, _ = tables
    assert rows(lookup.product_search(p, "leche", 1)) == [(A, "LECHE ENTERA 1L")]
    assert rows(lookup.product_search(p, "leche", 0)) == []
    with pytest.raises(ValueError):
        lookup.product_search(p, "leche", -1)
    extra = spark.createDataFrame([("1", "a\\b c")], "productos_ean string, productos_descripcion string")
    assert rows(lookup.product_search(extra, "a\\b")) == [("1", "a\\b c")]
    # The backslash is literal, so it does not escape the '_' wildcard after it.
    assert rows(lookup.product_search(extra, "a\\_ c")) == [("1", "a\\b c")]
    assert rows(lookup.product_search(extra, "a\\\\")) == []


def test_search_ignores_repeated_lines(tables):
    p, _ = tables
    assert rows(lookup.product_search(p.unionByName(p), "leche")) == rows(lookup.product_search(p, "leche"))
    m = fx.merchants(p.sparkSession)
    assert rows(lookup.basket_comparison(p.unionByName(p), m.unionByName(m), [A, B])) == rows(
        lookup.basket_comparison(p, m, [A, B])
    )


def test_store_basket_prices_each_branch_alone(tables):
    p, m = tables
    assert rows(lookup.store_basket_comparison(p, m, [A, B])) == [
        ("4", "1", "50", None, 140.75, 2),
        ("1", "1", "10", "Alfa", 150.25, 2),
        ("1", "1", "11", "Alfa", 150.50, 2),
    ]
    assert rows(lookup.store_basket_comparison(p, m, [A, A])) == []


def test_searching_the_published_products_equals_searching_price_lines(spark, scratch):
    from gondola.operators.lookup import product_search
    from gondola.plans.snapshot import publish_snapshot, read_side_table
    from gondola.sources.extract import Snapshot
    from tests import fixtures

    prices, merchants = fixtures.prices(spark), fixtures.merchants(spark)
    publish_snapshot(spark, scratch, "a", Snapshot(prices=prices, branches=merchants, merchants=merchants))
    products = read_side_table(spark, scratch, "products")
    assert sorted(map(tuple, products.collect())) == sorted({(r[0], r[5]) for r in fixtures.PRICE_ROWS if r[0]})
    for text in ("leche", "caf_", "100%"):
        assert product_search(products, text).collect() == product_search(prices, text).collect() != []
