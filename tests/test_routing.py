"""Work list and member routing on a made-up archive listing."""

from __future__ import annotations

import datetime as dt

import pytest

from gondola.sources.routing import NoRetailerZips, checked_worklist, member_routing

D = dt.date(2026, 6, 1)
T = dt.datetime(2026, 6, 1, 8, 0)
SCHEMA = "archive string, feed_date date, published_at timestamp, inner_zip string, member_path string, entry_order int, header string"


def listing(spark, rows):
    return spark.createDataFrame([(a, D, T, z, m, o, h) for a, z, m, o, h in rows], SCHEMA)


def test_routing_first_match_by_base_name(spark):
    # Made-up listing: odd names, a folder, a stale second price file, a .ZIP leftover.
    m = listing(
        spark,
        [
            ("a.zip", "LEEME.txt", None, 0, None),
            ("a.zip", "r1.zip", None, 1, None),
            ("a.zip", "X.ZIP", None, 2, None),
            ("a.zip", "r1.zip", "comercio_1/", 0, None),
            ("a.zip", "r1.zip", "comercio_1/PRODUCTOS.CSV", 1, "h1"),
            ("a.zip", "r1.zip", "productos_2.csv", 2, "h2"),
            ("a.zip", "r1.zip", "comercio_sucursales.csv", 3, "h3"),
            ("a.zip", "r1.zip", "Comercio.csv", 4, "h4"),
            ("a.zip", "X.ZIP", "productos.csv", 0, "h5"),
        ],
    )
    got = sorted(tuple(r) for r in member_routing(m).select("inner_zip", "table_kind", "member_path").collect())
    assert got == [
        ("r1.zip", "branches", "comercio_sucursales.csv"),
        ("r1.zip", "merchants", "Comercio.csv"),
        ("r1.zip", "prices", "comercio_1/PRODUCTOS.CSV"),
    ]
    work = sorted(tuple(r) for r in checked_worklist(m).collect())
    assert work == [("a.zip", "r1.zip", 0)]


def test_archive_without_retailer_zips_is_an_error(spark):
    m = listing(spark, [("b.zip", "LEEME.txt", None, 0, None), ("b.zip", "OLD.ZIP", None, 1, None)])
    with pytest.raises(NoRetailerZips):
        checked_worklist(m)
    with pytest.raises(NoRetailerZips):
        checked_worklist(m, "missing.zip")
