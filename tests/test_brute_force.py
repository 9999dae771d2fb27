"""Jobs without a SQL statement, checked against brute-force versions on small inputs."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from gondola.functions.text import fold_text
from gondola.operators import chains, lookup, requests
from gondola.operators.components import ean_description_components
from gondola.sources.extract import snapshot_from_feed
from gondola.sources.feed import Feed, RequestLogs


@pytest.fixture(scope="module")
def snap(spark, sf001):
    feed = Feed.read(spark, sf001)
    return snapshot_from_feed(feed, "precios_20260607.zip")


def test_components_equal_union_find(spark, snap):
    got = {r[0]: (r[1], r[2]) for r in ean_description_components(snap.prices).collect()}
    pairs = {
        (r[0], fold_text(r[1]))
        for r in snap.prices.where("productos_ean IS NOT NULL AND productos_descripcion IS NOT NULL")
        .select("productos_ean", "productos_descripcion").distinct().collect()
    }
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ean, desc in pairs:
        a, b = find(("e", ean)), find(("d", desc))
        if a != b:
            parent[a] = b
    groups = {}
    for ean, _ in pairs:
        groups.setdefault(find(("e", ean)), set()).add(ean)
    expected = {e: (min(g), len(g)) for g in groups.values() for e in g}
    assert got == expected
    assert any(size > 1 for _, size in got.values())


def test_components_made_up_chain(spark):
    # Made-up descriptions linking 1-2-3 through accents and spacing; 4 stands alone.
    rows = [("1", "Café  Molido"), ("2", "cafe molido"), ("2", "Té Verde"), ("3", "TE VERDE"), ("4", "Agua")]
    df = spark.createDataFrame(rows, "productos_ean string, productos_descripcion string")
    got = sorted(tuple(r) for r in ean_description_components(df).collect())
    assert got == [("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1)]


def test_batch_search_equals_single_searches(spark, snap, sf001):
    logs = RequestLogs.read(spark, sf001)
    batch = requests.batch_product_search(logs.searches, snap.prices)
    by_req = {}
    for r in batch.collect():
        by_req.setdefault(r["request_id"], []).append((r["result_rank"], r["productos_ean"], r["productos_descripcion"]))
    reqs = logs.searches.dropDuplicates(["request_id"]).orderBy("request_id").limit(40).collect()
    checked = 0
    for req in reqs:
        limit = 30 if req["limite"] is None else req["limite"]
        if limit < 0:
            assert req["request_id"] not in by_req
            continue
        single = [(i + 1, e, d) for i, (e, d) in enumerate(
            tuple(x) for x in lookup.product_search(snap.prices, req["texto"], limit).collect()
        )]
        assert sorted(by_req.get(req["request_id"], [])) == single, req
        checked += 1
    assert checked > 10


def test_batch_basket_equals_single_baskets(spark, snap, sf001):
    logs = RequestLogs.read(spark, sf001)
    cp = chains.chain_min_price(snap.prices, snap.merchants)
    batch = requests.batch_basket_comparison(logs.baskets, cp)
    by_req = {}
    for r in batch.collect():
        by_req.setdefault(r["request_id"], []).append(
            (r["result_rank"], r["comercio_bandera_nombre"], r["total_carrito"], r["productos_encontrados"])
        )
    reqs = logs.baskets.dropDuplicates(["request_id"]).orderBy("request_id").limit(25).collect()
    for req in reqs:
        single = [(i + 1, *tuple(x)) for i, x in enumerate(
            lookup.basket_comparison(snap.prices, snap.merchants, list(req["eans"])).collect()
        )]
        assert sorted(by_req.get(req["request_id"], [])) == single, req


def test_approx_distinct_within_bounds(snap):
    lines = chains.counting_lines(snap.prices, snap.merchants)
    exact = {r[0]: r[1] for r in lines.groupBy("comercio_bandera_nombre").agg(F.count_distinct("productos_ean")).collect()}
    est = {r[0]: r[1] for r in chains.approx_distinct_products_per_chain(snap.prices, snap.merchants).collect()}
    assert est.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(est[k] - v) <= 0.05 * v


def test_approx_quantiles_rank_bounds(snap):
    got = chains.approx_price_quantiles_per_product(snap.prices).collect()
    valid = snap.prices.where("productos_ean IS NOT NULL AND productos_precio_lista > 0")
    values = {}
    for r in valid.select("productos_ean", "productos_precio_lista").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in got:
        xs = sorted(values[r["productos_ean"]])
        n = len(xs)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            slack = 0 if n <= 100 else 0.01 * n
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (r, xs)


def test_top_terms_bounds(spark, sf001):
    logs = RequestLogs.read(spark, sf001)
    freq = {r["term"]: r["requests"] for r in requests.search_term_frequency(logs.searches).collect()}
    total = sum(freq.values())
    top = {r["term"]: r["requests_estimate"] for r in requests.approx_top_search_terms(logs.searches).collect()}
    for term, n in freq.items():
        if n > 0.01 * total:
            assert term in top
        if n < 0.005 * total:
            assert term not in top
    for term, est in top.items():
        assert abs(est - freq[term]) <= 0.005 * total


def test_price_outliers_equal_brute_force(snap):
    got = sorted(
        (r["productos_ean"], r["id_sucursal"], r["productos_precio_lista"], r["median_price"])
        for r in chains.price_outliers(snap.prices, snap.merchants).collect()
    )
    valid = snap.prices.where("productos_ean IS NOT NULL AND productos_precio_lista > 0")
    values = {}
    for r in valid.select("productos_ean", "productos_precio_lista").collect():
        values.setdefault(r[0], []).append(r[1])
    median = {}
    for ean, xs in values.items():
        xs = sorted(xs)
        median[ean] = xs[math.ceil(0.5 * len(xs)) - 1]
    lines = chains.counting_lines(snap.prices, snap.merchants).collect()
    want = sorted(
        (r["productos_ean"], r["id_sucursal"], r["productos_precio_lista"], median[r["productos_ean"]])
        for r in lines
        if not (0.2 <= r["productos_precio_lista"] / median[r["productos_ean"]] <= 5.0)
    )
    assert got == want
