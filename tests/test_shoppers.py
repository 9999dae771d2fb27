"""Jobs for shoppers on the logged requests, against plain Python versions of their rules."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import permutations

import pytest

from gondola import jobs
from gondola.operators import nearby, requests
from gondola.operators.history import BRANCH_PRODUCT_KEY
from gondola.sources.extract import extract_prices
from gondola.sources.feed import Feed, RequestLogs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def once(frame) -> dict:
    return {r["request_id"]: r for r in frame.collect()}


def test_products_asked_together(spark, folder):
    baskets = {i: {e for e in r["eans"] if e is not None} for i, r in once(RequestLogs.read(spark, folder).baskets).items()}
    held, pairs = Counter(e for b in baskets.values() for e in b), Counter(p for b in baskets.values() for p in permutations(b, 2))
    found = {(r[0], r[1]): tuple(r)[2:] for r in jobs.products_asked_together(spark, folder).collect()}
    assert {p: r[0] for p, r in found.items()} == pairs
    for (a, b), (n, confidence, lift) in found.items():
        assert confidence == pytest.approx(n / held[a]) and lift == pytest.approx(n / held[a] / (held[b] / len(baskets)))
        assert found[b, a][2] == lift


def test_very_long_baskets_are_paired_in_parts(spark):
    eans = [str(i) for i in range(150)]
    frame = spark.createDataFrame([(1, [*eans, "3", None]), (2, ["3", "7"]), (3, [])], "request_id long, eans array<string>")
    found = {(r[0], r[1]): r[2] for r in requests.products_asked_together(frame).collect()}
    assert len(found) == 150 * 149 and found["3", "7"] == found["7", "3"] == 2 and found["0", "149"] == 1


def test_price_drop_alerts(spark, folder):
    days = defaultdict(dict)
    for r in jobs.cheapest_price_history(spark, folder).collect():
        days[r["productos_ean"]][r["feed_date"]] = r["precio_minimo"]
    expected = set()
    for i, r in once(RequestLogs.read(spark, folder).details).items():
        prices, day = days.get(r["ean"], {}), r["requested_at"].date()
        known = [d for d in prices if d <= day]
        asked = prices[max(known)] if known else 0
        later = [d for d in sorted(prices) if d > day and prices[d] < asked]
        if later:
            expected.add((i, r["ean"], asked, later[0], prices[later[0]]))
    assert {tuple(r) for r in jobs.price_drop_alerts(spark, folder).collect()} == expected and expected


def test_daily_price_index(spark, folder):
    feed = Feed.read(spark, folder)
    days = {r[0]: {} for r in feed.members.select("feed_date").distinct().collect()}
    for r in extract_prices(feed, lineage=("feed_date",)).select(*BRANCH_PRODUCT_KEY, "productos_precio_lista", "feed_date").collect():
        *key, price, day = r
        if None not in key and price is not None and price > 0:
            days[day][tuple(key)] = min(price, days[day].get(tuple(key), price))
    index, before, found = 100.0, {}, {r["feed_date"]: r for r in jobs.daily_price_index(spark, folder).collect()}
    assert found.keys() == days.keys()
    for day in sorted(days):
        both = days[day].keys() & before.keys()
        change = math.exp(math.fsum(math.log(days[day][k] / before[k]) for k in both) / len(both)) - 1 if both else None
        index *= 1 + (change or 0)
        assert tuple(found[day])[1:] == (len(both), pytest.approx(change) if both else None, pytest.approx(index))
        before = days[day]


def kilometres(a: tuple, b: tuple) -> float:
    """Great-circle distance by the angle between two directions in space."""
    (x, y), (u, v) = (tuple(map(math.radians, p)) for p in (a, b))
    p, q = ([math.cos(t) * math.cos(g), math.cos(t) * math.sin(g), math.sin(t)] for t, g in ((x, y), (u, v)))
    cross = [p[1] * q[2] - p[2] * q[1], p[2] * q[0] - p[0] * q[2], p[0] * q[1] - p[1] * q[0]]
    return 6371 * math.atan2(math.hypot(*cross), sum(i * j for i, j in zip(p, q)))


def test_nearby_baskets(spark, folder):
    logs = RequestLogs.read(spark, folder)
    feed, archive, snap = jobs._current(spark, folder)
    names = defaultdict(set)
    for r in snap.merchants.collect():
        names[r["id_comercio"], r["id_bandera"]].add(r["comercio_bandera_nombre"])
    lowest = defaultdict(dict)
    for ean, *branch, price in snap.prices.select("productos_ean", "id_comercio", "id_bandera", "id_sucursal", "productos_precio_lista").collect():
        if ean is not None and None not in branch and price is not None and price > 0 and tuple(branch[:2]) in names:
            lowest[tuple(branch)][ean] = min(price, lowest[tuple(branch)].get(ean, price))
    places = defaultdict(list)
    for *branch, lat, lon in nearby.branch_positions(feed, archive).collect():
        places[tuple(branch)].append((math.degrees(lat), math.degrees(lon)))
    where = once(logs.locations)
    expected = {}
    for i, r in once(logs.baskets).items():
        at = (where[i]["latitud"], where[i]["longitud"]) if i in where else (None, None)
        if None in at or abs(at[0]) > 90 or abs(at[1]) > 180 or not r["eans"] or None in r["eans"] or len(set(r["eans"])) < len(r["eans"]):
            continue
        for branch, positions in places.items():
            apart = min(kilometres(at, p) for p in positions)
            if apart <= 10 and all(e in lowest[branch] for e in r["eans"]):
                total = sum(Decimal(repr(lowest[branch][e])) for e in r["eans"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
                name = min((n for n in names[branch[:2]] if n is not None), default=None)
                expected[i, *branch] = (name, pytest.approx(apart, abs=1e-6), float(total))
    found = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.nearby_basket_comparison(spark, folder).collect()}
    assert found == expected


def test_distances_at_the_poles_and_the_date_line(spark):
    """Made-up shoppers and branches at the corners of the map; one branch has two positions."""
    shoppers = [(1, 89.99, 10.0), (2, 0.0, 179.99), (3, -89.999, 0.0), (4, 0.0, 0.0), (5, None, 1.0), (6, 91.0, 0.0)]
    branches = [("n", 89.98, -170.0), ("e", 0.01, -179.99), ("e", 0.05, 179.95), ("s", -90.0, 77.0), ("z", 0.0, 0.0899)]
    positions = spark.createDataFrame([("1", "1", b, *p) for b, *p in branches], "id_comercio string, id_bandera string, id_sucursal string, a double, b double")
    asked = spark.createDataFrame(shoppers, "request_id long, a double, b double")
    place = lambda frame: nearby.located(frame, frame.a, frame.b)
    found = {(r["request_id"], r["id_sucursal"]): r["distance_km"] for r in nearby.branches_near(place(asked), place(positions), 10.0).collect()}
    near = {(i, b): kilometres(s, p) for i, *s in shoppers[:4] for b, *p in reversed(branches) if kilometres(s, p) <= 10}
    assert found.keys() == near.keys() == {(1, "n"), (2, "e"), (3, "s"), (4, "z")}
    assert found == {k: pytest.approx(v, abs=1e-6) for k, v in near.items()}


def test_ranks_of_a_term_in_several_partitions(spark):
    """Made-up matches: one term has nearly all of them, with ties in the description."""
    rows = [("often", str(i), f"d{i // 3:04}") for i in range(3000)] + [("once", "1", "x")]
    found = requests.ranked_matches(spark.createDataFrame(rows, "term string, productos_ean string, productos_descripcion string")).collect()
    expected = {r: i for i, r in enumerate(sorted(rows[:-1], key=lambda r: (r[2], r[1])), 1)} | {rows[-1]: 1}
    assert {tuple(r)[:3]: r[3] for r in found} == expected
