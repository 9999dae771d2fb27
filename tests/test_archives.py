"""Loading archives: routing, header binding, dialect, validation and publishing."""

from __future__ import annotations

import io
import os

import pytest

from gondola.plans import snapshot
from tests import archives


def rows(df, *cols):
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


@pytest.fixture()
def landing(scratch):
    return archives.good_archive(os.path.join(scratch, "precios_20260601.zip"))


def test_archive_loads_routed_members_bound_by_name(spark, landing, scratch):
    out = snapshot.load_snapshot(spark, landing, os.path.join(scratch, "published"))
    counts = {r["table_name"]: r["row_count"] for r in out.collect()}
    assert counts == {"merchants": 3, "branches": 1, "prices": 6}
    snap = snapshot.read_snapshot(spark, os.path.join(scratch, "published"))
    assert rows(snap.prices, "productos_ean", "id_comercio", "id_sucursal", "productos_precio_lista",
                "productos_precio_referencia", "productos_descripcion", "productos_precio_unitario_promo1",
                "productos_precio_unitario_promo2") == sorted(
        [
            ("7790000000011", "1", "10", 100.0, 120.0, "Leche Entera 1L", 90.0, None),
            ("7790000000028", "1", "10", 50.25, None, "Café | Molido", None, None),
            ("7790000000011", "1", "20", None, None, 'Leche "Entera"\nlarga', None, None),
            ("7790000000011", "1", "11", None, None, "Leche Entera 1L", None, None),
            ("7790000000011", "007", "1", 80.0, None, None, None, None),
            ("7790000000028", "007", "1", None, None, None, None, None),
        ],
        key=repr,
    )
    assert rows(snap.merchants, "id_comercio", "id_bandera", "comercio_bandera_nombre", "comercio_extra") == sorted(
        [("1", "1", "Alfa", "x"), ("1", "2", "Alfa Express", "y"), ("007", "1", "Beta", None)], key=repr
    )
    assert rows(snap.branches, "id_comercio", "id_sucursal", "sucursales_numero") == [("1", "10", "0120")]
    assert "sucursales_localidad" not in snap.branches.columns


def test_failed_load_keeps_previous_snapshot(spark, landing, scratch):
    published = os.path.join(scratch, "published")
    snapshot.load_snapshot(spark, landing, published)
    before = snapshot.current_snapshot(spark, published)
    bad_dir = os.path.join(scratch, "bad")
    os.makedirs(bad_dir)
    no_zip = archives.write_archive(os.path.join(bad_dir, "precios_20260602.zip"), {"LEEME.txt": "nada"})
    with pytest.raises(snapshot.ArchiveRejected):
        snapshot.load_snapshot(spark, no_zip, published)
    no_prices = archives.write_archive(
        os.path.join(scratch, "precios_20260603.zip"), {"cadena_001.zip": {"comercio.csv": archives.MERCHANTS_1}}
    )
    with pytest.raises(snapshot.ArchiveRejected):
        snapshot.load_snapshot(spark, no_prices, published)
    corrupt = archives.write_archive(
        os.path.join(scratch, "precios_20260604.zip"), {"cadena_001.zip": b"this is not a zip file"}
    )
    with pytest.raises(Exception):
        snapshot.load_snapshot(spark, corrupt, published)
    long_row = archives.write_archive(
        os.path.join(scratch, "precios_20260605.zip"),
        {"cadena_001.zip": {"productos.csv": "productos_ean|id_comercio\n1|2|3\n"}},
    )
    with pytest.raises(Exception, match="more fields|fields, header"):
        snapshot.load_snapshot(spark, long_row, published)
    assert snapshot.current_snapshot(spark, published) == before
    assert os.path.exists(landing)


def test_second_load_replaces_first(spark, landing, scratch):
    published = os.path.join(scratch, "published")
    snapshot.load_snapshot(spark, landing, published)
    other = archives.write_archive(
        os.path.join(scratch, "precios_20260609.zip"),
        {"cadena_009.zip": {"productos.csv": "productos_ean|id_comercio|id_bandera|productos_precio_lista\n5|9|1|3\n"}},
    )
    snapshot.load_snapshot(spark, other, published)
    snap = snapshot.read_snapshot(spark, published)
    assert rows(snap.prices, "productos_ean", "productos_precio_lista") == [("5", 3.0)]
    assert snapshot.current_snapshot(spark, published).archive == "precios_20260609.zip"


def test_point_lookup_equals_filter(spark, landing, scratch):
    published = os.path.join(scratch, "published")
    snapshot.load_snapshot(spark, landing, published)
    whole = snapshot.read_snapshot(spark, published).prices
    got = snapshot.ean_point_lookup(spark, published, "7790000000011")
    assert rows(got, *got.columns) == rows(whole.where("productos_ean = '7790000000011'"), *got.columns)
    assert got.count() == 4
    assert snapshot.ean_point_lookup(spark, published, None).count() == 0
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(productos_ean), EqualTo(productos_ean,7790000000011)]" in plan


def test_load_writes_quarantine_and_audit_next_to_snapshot(spark, landing, scratch):
    published = os.path.join(scratch, "published")
    snapshot.load_snapshot(spark, landing, published)
    q = snapshot.read_side_table(spark, published, snapshot.QUARANTINE)
    assert sorted(((r["raw_price"], r["reason"]) for r in q.collect()), key=repr) == sorted(
        [("12,5", "unparsable"), (None, "missing"), ("nan", "unparsable")], key=repr
    )
    audit = {r["inner_zip"]: r for r in snapshot.read_side_table(spark, published, snapshot.LOAD_AUDIT).collect()}
    assert set(audit) == {"cadena_001.zip", "cadena_002.zip"}
    assert audit["cadena_001.zip"]["price_lines"] == 4 and audit["cadena_001.zip"]["skipped_lines"] == 1
    assert audit["cadena_001.zip"]["cleaned_id_cells"] == 1
    assert audit["cadena_002.zip"]["merchant_lines"] == 1 and audit["cadena_002.zip"]["branch_lines"] == 0
