"""Physical plans: filters reach the scan, dimensions broadcast, lookups stay in the JVM."""

from __future__ import annotations

import pytest

from gondola import jobs
from gondola.operators import chains, lookup
from gondola.sources.extract import snapshot_from_feed
from gondola.sources.feed import Feed


def plan_of(df) -> str:
    df.collect()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def snap(spark, sf001):
    return snapshot_from_feed(Feed.read(spark, sf001), "precios_20260607.zip")


def test_archive_filter_and_columns_reach_the_scan(snap):
    df = lookup.product_search(snap.prices, "leche")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "feed_prices" in line]
    assert scans
    for line in scans:
        assert "EqualTo(archive,precios_20260607.zip)" in line
        assert "productos_precio_referencia" not in line.split("ReadSchema")[1]


def test_basket_broadcasts_small_sides_and_runs_no_python(snap):
    df = lookup.basket_comparison(snap.prices, snap.merchants, ["7793694015728", "7793848874355"])
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_chain_minima_aggregate_partially_before_the_shuffle(snap):
    plan = plan_of(chains.chain_min_prices(snap.prices, snap.merchants))
    assert plan.count("HashAggregate") >= 2


@pytest.mark.parametrize("build", ["search", "detail"])
def test_search_and_detail_run_no_python(snap, build):
    if build == "search":
        df = lookup.product_search(snap.prices, "leche")
    else:
        df = lookup.product_price_detail(snap.prices, snap.merchants, "7793694015728")
    plan = plan_of(df)
    assert "Python" not in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_asof_baskets_copy_no_prices_for_popular_items(spark, sf0001):
    """Every requested item meets one row with all offers of its product that day."""
    plan = plan_of(jobs.asof_basket_comparison(spark, sf0001))
    assert "_salt" not in plan and "collect_list" in plan
