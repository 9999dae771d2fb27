"""Archive listing, work list and member routing.

An archive is a ZIP of retailer ZIPs.  Only outer entries whose name ends in
``.zip`` (case-sensitive) are retailer ZIPs; text files, folders and
``.ZIP`` leftovers are skipped.  Inside a retailer ZIP, each table is read from
the *first* member (by position) whose lower-cased base name contains its
keyword:

* prices - ``productos``;
* branches - ``sucursal``;
* merchants - ``comercio`` but not ``sucursal`` (so ``comercio_sucursales.csv``
  is a branch file).

Later matches, such as a stale ``productos_2.csv``, are never read.  All of
this works on the listing alone, which is tiny next to the lines it routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gondola.functions.text import first_line_names, split_header
from gondola.schema import TABLE_BRANCHES, TABLE_MERCHANTS, TABLE_PRICES

# Words in a member's file name that mark it as prices, branches or merchants.
TABLE_WORDS = PRICES_WORD, BRANCHES_WORD, MERCHANTS_WORD = "productos", "sucursal", "comercio"


def is_inner_zip(name: Column) -> Column:
    return name.endswith(".zip")


def base_name(path: Column) -> Column:
    return F.lower(F.substring_index(path, "/", -1))


def outer_entries(members: DataFrame) -> DataFrame:
    """One row per outer entry (rows without a member path).

    A listing row with a header but no member path is a damaged member row,
    not an outer entry, so for each (archive, inner_zip) the header-less row
    with the smallest position is kept.
    """
    rows = members.where(F.col("member_path").isNull())
    pick = F.min_by(
        F.struct(*[F.col(c) for c in members.columns]),
        F.struct(F.col("header").isNotNull(), F.col("entry_order")),
    )
    return rows.groupBy("archive", "inner_zip").agg(pick.alias("e")).select(
        *[F.col(f"e.{c}").alias(c) for c in members.columns]
    )


def retailer_zips(members: DataFrame) -> DataFrame:
    """Outer entries that are retailer ZIPs."""
    return outer_entries(members).where(is_inner_zip(F.col("inner_zip")))


def inner_zip_worklist(members: DataFrame, archive: str | None = None) -> DataFrame:
    """Retailer ZIPs numbered 0, 1, 2, ... in archive order, one load task each.

    Columns: archive, inner_zip, work_index.  The numbering window is per
    archive over its outer entries only (a few thousand rows at most).
    """
    entries = retailer_zips(members)
    if archive is not None:
        entries = entries.where(F.col("archive") == F.lit(archive))
    order = Window.partitionBy("archive").orderBy("entry_order", "inner_zip")
    return entries.select(
        "archive",
        "inner_zip",
        (F.row_number().over(order) - 1).cast("int").alias("work_index"),
    )


class NoRetailerZips(ValueError):
    """An archive without any retailer ZIP: there is nothing to load."""


def checked_worklist(members: DataFrame, archive: str | None = None) -> DataFrame:
    """``inner_zip_worklist``, raising when an archive has no retailer ZIP at all."""
    work = inner_zip_worklist(members, archive)
    listed = members if archive is None else members.where(F.col("archive") == F.lit(archive))
    empty = (
        listed.select("archive").distinct().join(work.select("archive").distinct(), "archive", "left_anti")
        .limit(10)
        .collect()
    )
    if archive is not None and not listed.limit(1).collect():
        raise NoRetailerZips(f"archive {archive} is not listed")
    if empty:
        raise NoRetailerZips("no retailer ZIP in: " + ", ".join(r["archive"] for r in empty))
    return work


def routing_kinds(path: Column) -> Column:
    """Array of the tables a member path is a candidate for."""
    name = base_name(path)
    return F.filter(
        F.array(
            F.when(name.contains(PRICES_WORD), F.lit(TABLE_PRICES)),
            F.when(name.contains(BRANCHES_WORD), F.lit(TABLE_BRANCHES)),
            F.when(name.contains(MERCHANTS_WORD) & ~name.contains(BRANCHES_WORD), F.lit(TABLE_MERCHANTS)),
        ),
        lambda k: k.isNotNull(),
    )


def is_read_member() -> Column:
    """Whether a listing row is a file within a retailer ZIP."""
    return F.col("member_path").isNotNull() & is_inner_zip(F.col("inner_zip")) & ~F.col("member_path").endswith("/")


def member_candidates(members: DataFrame, archive: str | None = None) -> DataFrame:
    """Every member whose name makes it a candidate for a table (first match or not)."""
    m = members.where(is_read_member())
    if archive is not None:
        m = m.where(F.col("archive") == F.lit(archive))
    return m.select(
        "archive",
        "inner_zip",
        "member_path",
        "entry_order",
        "header",
        "feed_date",
        "published_at",
        F.explode(routing_kinds(F.col("member_path"))).alias("table_kind"),
    )


def member_routing(members: DataFrame, archive: str | None = None) -> DataFrame:
    """The member read for each (archive, inner_zip, table_kind).

    Columns: archive, inner_zip, table_kind, member_path, entry_order, header,
    feed_date, published_at.
    """
    candidates = member_candidates(members, archive)
    first = F.min_by(
        F.struct("member_path", "entry_order", "header", "feed_date", "published_at"),
        F.col("entry_order"),
    )
    return (
        candidates.groupBy("archive", "inner_zip", "table_kind")
        .agg(first.alias("m"))
        .select("archive", "inner_zip", "table_kind", "m.*")
    )


def routed_members(members: DataFrame, kind: str, archive: str | None = None) -> DataFrame:
    """(archive, inner_zip, member_path) of the member read for one table."""
    return (
        member_routing(members, archive)
        .where(F.col("table_kind") == F.lit(kind))
        .select("archive", "inner_zip", "member_path")
    )


def routed_lines(lines: DataFrame, members: DataFrame, kind: str, archive: str | None = None) -> DataFrame:
    """Lines of the members the loader reads for ``kind``.

    The archive filter is applied to both sides, so it reaches the Parquet
    scan of the (large) line table; the routing side is one row per retailer
    ZIP and is broadcast by the planner once its size is known.
    """
    if archive is not None:
        lines = lines.where(F.col("archive") == F.lit(archive))
    keys = routed_members(members, kind, archive)
    return lines.join(keys, ["archive", "inner_zip", "member_path"], "left_semi")


def unrouted_lines(lines: DataFrame, members: DataFrame, kind: str, archive: str | None = None) -> DataFrame:
    """Lines of members the loader never reads for ``kind`` (stale copies, etc.)."""
    if archive is not None:
        lines = lines.where(F.col("archive") == F.lit(archive))
    keys = routed_members(members, kind, archive)
    return lines.join(keys, ["archive", "inner_zip", "member_path"], "left_anti")


def header_columns(members: DataFrame) -> DataFrame:
    """Adds header_columns: the header split on '|', trimmed and lower-cased."""
    return members.withColumn("header_columns", split_header(F.col("header")))


def archive_member_headers(heads: DataFrame) -> DataFrame:
    """The column names of every member that the load would read, from the file's own first text.

    ``heads`` has a row per member: head_id, archive, inner_zip, member_path, entry_order, head.  Files without a header, or
    with one whose quote is still open where ``head`` ends, get NULL.
    """
    candidates = heads.where(is_read_member()).withColumn("table_kind", F.explode(routing_kinds(F.col("member_path"))))
    first = F.min_by(F.struct("member_path", "head"), F.struct("entry_order", "head_id")).alias("m")
    routed = candidates.groupBy("archive", "inner_zip", "table_kind").agg(first)
    return routed.select(
        "archive", "inner_zip", "table_kind", F.col("m.member_path").alias("member_path"), first_line_names(F.col("m.head")).alias("header_columns")
    )
