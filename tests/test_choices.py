"""Two-stop baskets, best values, substitutes, the product master and file headers, against plain Python versions of their rules."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations

import numpy as np
import pytest

from gondola import jobs
from gondola.operators import chains
from gondola.operators.products import product_master
from gondola.operators.two_stops import cheap_choices, two_stop_baskets
from gondola.operators.value import best_value_search
from gondola.schema import PRICES_SCHEMA
from gondola.sources.extract import extract_prices
from gondola.sources.feed import Feed, RequestLogs
from gondola.sources.routing import archive_member_headers
from tests import fixtures


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def offers(spark, folder) -> dict:
    """Each chain's cheapest prices: {chain: {ean: price}}."""
    out = defaultdict(dict)
    for r in jobs.chain_min_prices(spark, folder).collect():
        out[r["comercio_bandera_nombre"]][r["productos_ean"]] = r["precio_minimo"]
    return out


def last(name: str | None) -> tuple:
    return name is None, name or ""


def cents(value: Decimal) -> float:
    return float(value.quantize(Decimal("0.01"), ROUND_HALF_UP))


def two_stops(basket: list, offers: dict) -> tuple | None:
    if not basket or None in basket or len(set(basket)) < len(basket):
        return None
    choices = []
    for names in [*combinations(offers, 1), *combinations(offers, 2)]:
        prices = [[offers[n][e] for n in names if e in offers[n]] for e in basket]
        if all(prices):
            choices.append((cents(sum(Decimal(str(min(p))) for p in prices)), len(names), sorted(map(last, names))))
    if not choices:
        return None
    cost, _, names = min(choices)
    return [None if missing else n for missing, n in names], cost, min((c[0] for c in choices if c[1] == 1), default=None)


def test_two_stop_baskets(spark, folder, offers):
    baskets = {r["request_id"]: r["eans"] for r in RequestLogs.read(spark, folder).baskets.collect()}
    expected = {i: found for i, eans in baskets.items() if (found := two_stops(eans, offers))}
    rows = jobs.two_stop_baskets(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected) > 0


def test_two_stops_of_unnamed_and_equal_chains(spark):
    """Made-up offers: one item only in the unnamed chain, one chain as cheap as two, gaps at either end of a basket."""
    offers = {None: {"a": 1.0, "d": 2.0}, "X": {"b": 1.005, "c": 1.0}, "Y": {"b": 1.005, "c": 1.0, "e": 3.0}, "Z": {"c": 1.0, "e": 3.0}}
    chain_prices = spark.createDataFrame(
        [(c, e, p) for c, sold in offers.items() for e, p in sold.items()], "comercio_bandera_nombre string, productos_ean string, precio_minimo double"
    )
    baskets = [["d", "b", "a"], ["a", "b", "d"], ["b", "c"], ["c", "e"], ["a", "b", "e"], ["a", "q"], ["q"], [], ["a", "a"], ["a", None], ["a"]]
    frame = spark.createDataFrame(list(enumerate(baskets)), "request_id long, eans array<string>")
    found = {r[0]: tuple(r)[1:] for r in two_stop_baskets(frame.union(frame), chain_prices).collect()}
    assert found == {i: x for i, b in enumerate(baskets) if (x := two_stops(b, offers))}
    assert found[0] == found[1] == (["X", None], 4.01, None) and found[2] == (["X"], 2.01, 2.01)
    assert two_stop_baskets(frame.limit(0), chain_prices).count() == two_stop_baskets(frame, chain_prices.limit(0)).count() == 0


def test_few_of_many_pairs_of_chains_are_kept():
    """Made-up offers of 300 chains for 4 items: of 45,150 choices, only those within about a cent of the cheapest are left."""
    prices = np.random.default_rng(1).integers(100, 100_000, (4, 300)) / 100
    prices[:, 7] = prices[:, 8]
    found = list(cheap_choices(np.full(4, 300), np.tile(np.arange(300), 4), prices.ravel()))
    cost = lambda names: round(prices[:, names].min(axis=1).sum(), 2)
    best = min(map(cost, map(list, combinations(range(300), 2))))
    assert min(cost(names) for names, _ in found) == best and len(found) < 10
    assert min(cost(names) for names, _ in found if len(names) == 1) == round(prices.sum(axis=0).min(), 2)


def votes(uses: set) -> str | None:
    count = defaultdict(set)
    for retailer, text in uses:
        if text is not None and text.strip():
            count[text].add(retailer)
    return min(count, key=lambda t: (-len(count[t]), t), default=None)


def test_product_master(spark, folder):
    products = defaultdict(list)
    for r in extract_prices(Feed.read(spark, folder), lineage=("inner_zip", "feed_date", "productos_marca")).collect():
        products[r["productos_ean"]].append(r)
    products.pop(None, None)
    expected = {
        ean: (
            votes({(r["inner_zip"], r["productos_descripcion"]) for r in rows}),
            votes({(r["inner_zip"], r["productos_marca"]) for r in rows}),
            len({r["inner_zip"] for r in rows}),
            min(r["feed_date"] for r in rows),
            max(r["feed_date"] for r in rows),
        )
        for ean, rows in products.items()
    }
    rows = jobs.product_master(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == expected and len(rows) == len(expected)


def test_retailers_not_lines_vote_for_a_name(spark):
    lines = [("1", "big", "Leche", None, d) for d in range(1, 9)] + [("1", "a", "leche", " ", 3), ("1", "b", "leche", "Sur", 9), ("2", "a", "", None, 1), (None, "a", "x", "x", 1)]
    frame = spark.createDataFrame(lines, "productos_ean string, inner_zip string, productos_descripcion string, productos_marca string, day int")
    found = product_master(frame.selectExpr("*", "date_add(date'2026-01-01', day) feed_date"))
    assert {tuple(r)[:4] for r in found.collect()} == {("1", "leche", "Sur", 3), ("2", None, None, 1)}


SIZE = re.compile(r"(?<![^\W_])(?<![.,])([0-9]+(?:[.,][0-9]+)?)\s*(kg|grs|gr|g|ml|cc|lt|l|un|u)(?![^\W_])", re.IGNORECASE)


def value(description: str | None, price: float) -> tuple | None:
    sizes = SIZE.findall(description or "")
    if not sizes or not (size := Decimal(sizes[-1][0].replace(",", "."))):
        return None
    written = sizes[-1][1].lower()
    unit = "kg" if written in ("kg", "g", "gr", "grs") else "u" if written.startswith("u") else "l"
    return unit, cents(Decimal(str(price)) * (1000 if written in ("g", "gr", "grs", "ml", "cc") else 1) / size)


@pytest.mark.parametrize("limit", [3, 30])
def test_best_value_search(spark, folder, limit):
    _, _, snap = jobs._current(spark, folder)
    lines = chains.counting_lines(snap.prices, snap.merchants).select(
        "productos_ean", "productos_descripcion", "comercio_bandera_nombre", "productos_precio_lista"
    ).distinct().checkpoint()
    products = [(r, v) for r in lines.collect() if (v := value(r[1], r[3]))]
    expected, phrases = set(), {r["term"] for r in jobs.search_term_frequency(spark, folder).collect()}
    for phrase in phrases:
        like = re.compile("".join({"%": ".*", "_": "."}.get(c, re.escape(c)) for c in phrase), re.IGNORECASE | re.DOTALL)
        best = {}
        for (ean, text, chain, _), (unit, price) in products:
            if like.search(text):
                best[unit, ean] = min(best.get((unit, ean), (price, last(chain))), (price, last(chain)))
        for unit in ("kg", "l", "u"):
            ranked = sorted((price, ean, chain) for (u, ean), (price, chain) in best.items() if u == unit)[:limit]
            expected |= {(phrase, unit, i, ean, None if chain[0] else chain[1], price) for i, (price, ean, chain) in enumerate(ranked, 1)}
    rows = jobs.best_value_search(spark, folder, limit).collect()
    assert {tuple(r) for r in rows} == expected and len(rows) == len(expected) > 0


def test_pack_sizes(spark):
    """Made-up descriptions with sizes that count, and with texts that only look like one."""
    texts = {
        "x 500g": ("kg", 2.01), "x 1,5 L": ("l", 0.67), "x 2 kg 250 GRS.": ("kg", 4.02), "x 0 g": None, "x500g": None, "x 500 gramos": None,
        "x .5 kg": None, "x 1.2.3 kg": None, "x 12 un": ("u", 0.08), "x (750cc)": ("l", 1.34), "x 6 uá": None, "x": None, "x 1 l 0 g": None,
    }
    rows = [(str(i), "1", "1", "1", 1.005, None, text, None, None) for i, text in enumerate(texts)]
    prices = spark.createDataFrame(rows, PRICES_SCHEMA)
    searches = spark.createDataFrame([(1, " X ", None)], "request_id long, texto string, requested_at timestamp")
    found = {r["productos_ean"]: (r["unit"], r["precio_unitario"]) for r in best_value_search(searches, prices, fixtures.merchants(spark)).collect()}
    assert found == {str(i): v for i, v in enumerate(texts.values()) if v}


def test_file_headers(spark):
    """Made-up beginnings of files, with quotes and blank lines in unusual places."""
    heads = {
        "A | b|\r\n1|2|3": ["a", "b", ""],
        '﻿\n \t\r\n"x|\ny""z" w|B"c"|"d"': ['x|\ny"z w', 'b"c"', "d"],
        "|a|a\rrest": ["", "a", "a"],
        '"open|a\n1|2': None,
        'a|b\n"open': ["a", "b"],
        '""\nnext': [""],
        "one": ["one"],
        "|".join(f'"c{i}"' for i in range(5000)): [f"c{i}" for i in range(5000)],
        " \n\t": None,
        "": None,
        None: None,
    }
    rows = [(i, "z", f"{i}.zip", "d/Productos.txt", 1, head) for i, head in enumerate(heads)]
    ignored = [(90, "z", "0.zip", "productos.csv", 1, "later"), (91, "z", "0.zip", "productos/", 0, "x"), (92, "z", "0.txt", "productos", 0, "x"), (93, "z", "0.zip", "nota.txt", 0, "x")]
    frame = spark.createDataFrame(rows + ignored, "head_id long, archive string, inner_zip string, member_path string, entry_order int, head string")
    found = {r["inner_zip"]: r["header_columns"] for r in archive_member_headers(frame).collect()}
    assert found == {f"{i}.zip": names for i, names in enumerate(heads.values())}
