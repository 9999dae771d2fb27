"""A folder of made-up archives, loaded into a dated history."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from gondola.plans import backfill, snapshot
from tests import archives

PRICES = "productos_ean|id_comercio|id_bandera|id_sucursal|productos_precio_lista\n{}|1|1|1|{}\n"


@pytest.fixture()
def landing(scratch):
    folder = Path(scratch, "landing")
    folder.mkdir()
    archives.good_archive(str(folder / "precios_20260602.zip"))
    archives.write_archive(str(folder / "precios_20260601.zip"), {"a b.zip": {"productos.csv": PRICES.format(5, 3)}})
    archives.write_archive(str(folder / "precios_20260603.zip"), {"LEEME.txt": "nada"})
    archives.write_archive(str(folder / "precios_20260604.zip"), {"a.zip": b"not a zip", "b.zip": {"comercio.csv": archives.MERCHANTS_1}})
    archives.write_archive(str(folder / "precios_20260605.zip"), {"a.zip": {"productos.csv": 'productos_ean|"id_comercio\n1|2\n3|4\n'}})
    (folder / "precios_20260606.zip").write_bytes(b"cut off")
    return folder


def outcome(frame) -> dict:
    return {r["archive"][8:16]: (r["status"], r["problems"], r["merchants"], r["branches"], r["prices"], r["is_current"]) for r in frame.collect()}


def test_history_of_a_folder(spark, landing, scratch):
    root = os.path.join(scratch, "history")
    before = {p.name: p.read_bytes() for p in landing.iterdir()}
    first = outcome(backfill.backfill(spark, str(landing), root, days_at_once=1))
    assert first == {
        "20260601": ("loaded", [], 0, 0, 1, False),
        "20260602": ("loaded", [], 3, 1, 6, True),
        "20260603": ("refused", ["no_inner_zip"], 0, 0, 0, False),
        "20260604": ("refused", ["no_price_member", "unreadable"], 0, 0, 0, False),
        "20260605": ("refused", ["unreadable"], 0, 0, 0, False),
        "20260606": ("refused", ["no_inner_zip", "unreadable"], 0, 0, 0, False),
    }
    stored = sorted(Path(root).rglob("*"))
    assert outcome(backfill.backfill(spark, str(landing), root)) == first and sorted(Path(root).rglob("*")) == stored
    archives.write_archive(str(landing / "precios_20260603.zip"), {"a.zip": {"productos.csv": PRICES.format(6, 4)}})
    archives.write_archive(str(landing / "precios_20260530.zip"), {"a.zip": {"productos.csv": PRICES.format(7, 5)}})
    again = outcome(backfill.backfill(spark, str(landing), root))
    assert again["20260603"] == ("loaded", [], 0, 0, 1, True) and again["20260530"][-1] is again["20260602"][-1] is False
    day = backfill.read_day(spark, root, "2026-06-01")
    assert [(r["productos_ean"], r["productos_precio_lista"]) for r in day.prices.collect()] == [("5", 3.0)]
    whole = snapshot.archive_feed(spark, str(landing / "precios_20260602.zip"))
    assert backfill.read_day(spark, root, "2026-06-02").merchants.columns == snapshot.extract_merchants(whole).columns
    assert all((landing / name).read_bytes() == data for name, data in before.items() if "0603" not in name)


def test_stored_lines_are_read_by_column(spark, scratch):
    """The lines of a table are stored apart from the others, in files of which a reader takes the columns it needs."""
    path = archives.good_archive(os.path.join(scratch, "precios_20260601.zip"))
    feed = snapshot.archive_feed(spark, path, stage=True)
    files = [{Path(f).parent for f in table.inputFiles()} for table in (feed.prices, feed.branches, feed.merchants)]
    assert [len(f) for f in files] == [1, 1, 1] and len(set.union(*files)) == 3
    assert feed.branches.count() == 1 and feed.merchants.count() == 3


def test_headers_are_parsed_like_data(spark, scratch):
    """A made-up merchant file with quoted names, one of which holds the separator; and a header quote left open."""
    merchants = '\n"id_comercio"|" ID_BANDERA "|"comercio_bandera_nombre"|"comercio|extra"|"otra"\n1|2|Alfa|x|y\n'
    path = archives.write_archive(os.path.join(scratch, "precios_20260601.zip"), {"a.zip": {"comercio.csv": merchants, "productos.csv": PRICES.format(5, 3)}})
    published = os.path.join(scratch, "published")
    snapshot.load_snapshot(spark, path, published)
    loaded = snapshot.read_snapshot(spark, published).merchants
    assert loaded.first().asDict() == {
        "id_comercio": "1", "id_bandera": "2", "comercio_bandera_nombre": "Alfa", "comercio|extra": "x", "otra": "y",
    }
    broken = {"a.zip": {"productos.csv": 'productos_ean|"id_comercio|id_bandera\n1|2|3\n'}}
    with pytest.raises(snapshot.ArchiveRejected, match="unreadable"):
        snapshot.load_snapshot(spark, archives.write_archive(os.path.join(scratch, "precios_20260602.zip"), broken), published)
    assert snapshot.read_snapshot(spark, published).prices.count() == 1


def test_searches_read_the_product_table_only(spark, scratch):
    published = os.path.join(scratch, "published")
    snapshot.load_snapshot(spark, archives.good_archive(os.path.join(scratch, "precios_20260601.zip")), published)
    found = snapshot.search_products(spark, published, " LECHE ", limit=1)
    assert [tuple(r) for r in found.collect()] == [("7790000000011", 'Leche "Entera"\nlarga')]
    assert {Path(f).parent.name for f in found.inputFiles()} == {"products"}
