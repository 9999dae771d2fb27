"""Cleaned, typed snapshot tables from routed feed lines.

The three extracts do what the loader does to each routed member: bind
columns by (normalised) header name, keep the table's allow-list, clean the
identifier columns and parse prices.  They work on the feed line tables, so
their filters reach the Parquet scan; ``gondola.sources.archive`` produces the
same rows straight from ZIP archives.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gondola.functions.ids import clean_id
from gondola.functions.prices import parse_price
from gondola.schema import (
    BRANCH_COLUMNS,
    MERCHANT_KEY_COLUMNS,
    PRICE_COLUMNS,
    PRICE_VALUE_COLUMNS,
    RAW_MERCHANT_COLUMNS,
    TABLE_BRANCHES,
    TABLE_MERCHANTS,
    TABLE_PRICES,
)
from gondola.sources.feed import Feed
from gondola.sources.routing import routed_lines

PRICE_ID_COLUMNS = ("productos_ean", "id_comercio", "id_bandera", "id_sucursal")
BRANCH_ID_COLUMNS = ("id_comercio", "id_bandera", "id_sucursal")
MERCHANT_ID_COLUMNS = ("id_comercio", "id_bandera")


def _typed(df: DataFrame, name: str, dtype: str):
    if name in df.columns:
        return F.col(name)
    return F.lit(None).cast(dtype)


def clean_price_columns(raw: DataFrame) -> list:
    """Projection of raw price text to the nine published columns."""
    cols = []
    for c in PRICE_COLUMNS:
        if c in PRICE_ID_COLUMNS:
            cols.append(clean_id(_typed(raw, c, "string")).alias(c))
        elif c in PRICE_VALUE_COLUMNS:
            cols.append(parse_price(_typed(raw, c, "string")).alias(c))
        else:
            cols.append(_typed(raw, c, "string").alias(c))
    return cols


def raw_ean_candidates(eans) -> list[str]:
    """Raw texts that can clean to one of ``eans``: the EAN itself or it with a float suffix."""
    out = set()
    for e in eans:
        if e is None:
            continue
        out.add(e + ".0")
        if not e.endswith(".0"):
            out.add(e)
    return sorted(out)


def extract_prices(
    feed: Feed, archive: str | None = None, lineage=("inner_zip",), eans: list[str] | None = None
) -> DataFrame:
    """Published price rows of ``archive`` (every archive when None), plus lineage columns.

    With ``eans``, only lines whose raw EAN can clean to one of them are read;
    that filter is on the raw column, so it reaches the Parquet scan.
    """
    lines = routed_lines(feed.prices, feed.members, TABLE_PRICES, archive)
    if eans is not None:
        lines = lines.where(F.col("productos_ean").isin(raw_ean_candidates(eans)))
    return lines.select(*lineage, *clean_price_columns(lines))


def extract_branches(feed: Feed, archive: str | None = None, lineage=()) -> DataFrame:
    lines = routed_lines(feed.branches, feed.members, TABLE_BRANCHES, archive)
    cols = [
        (clean_id(_typed(lines, c, "string")) if c in BRANCH_ID_COLUMNS else _typed(lines, c, "string")).alias(c)
        for c in BRANCH_COLUMNS
    ]
    return lines.select(*lineage, *cols)


def extract_merchants(feed: Feed, archive: str | None = None, lineage=()) -> DataFrame:
    """Merchant rows with every column the merchant files carry, IDs cleaned."""
    lines = routed_lines(feed.merchants, feed.members, TABLE_MERCHANTS, archive)
    extra = [c for c in lines.columns if c not in RAW_MERCHANT_COLUMNS and c not in _LINEAGE]
    names = [c for c in RAW_MERCHANT_COLUMNS if c in lines.columns or c in MERCHANT_KEY_COLUMNS]
    cols = [
        (clean_id(_typed(lines, c, "string")) if c in MERCHANT_ID_COLUMNS else _typed(lines, c, "string")).alias(c)
        for c in [*names, *extra]
    ]
    return lines.select(*lineage, *cols)


_LINEAGE = ("line_id", "archive", "feed_date", "published_at", "inner_zip", "member_path")


@dataclass(frozen=True)
class Snapshot:
    """The three published tables of one archive."""

    prices: DataFrame
    branches: DataFrame
    merchants: DataFrame


def snapshot_from_feed(feed: Feed, archive: str, eans: list[str] | None = None) -> Snapshot:
    """Snapshot of one archive computed from the feed line tables (optionally only some EANs' prices)."""
    return Snapshot(
        prices=extract_prices(feed, archive, lineage=(), eans=eans),
        branches=extract_branches(feed, archive),
        merchants=extract_merchants(feed, archive),
    )
