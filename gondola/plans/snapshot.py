"""Snapshot load and publish.

A snapshot is the three cleaned tables of one archive.  Publishing writes
them under a new folder ``<root>/snapshots/<seq>-<archive>-<run>/`` and only
then writes a small ``_published`` marker there.  Readers pick the marked
snapshot with the highest sequence number, so they see the previous
snapshot or all three new tables, never a mix, and a failed or stopped load
leaves nothing visible.  Input archives are never modified or deleted.

Prices are stored clustered by EAN (range-partitioned and sorted, with a
Parquet Bloom filter on the EAN column), so a point lookup skips every file
and row group whose EAN range or filter excludes the key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.operators.feed_audit import (
    archive_validation,
    blocking_problems,
    price_quarantine,
    routed_price_lines,
    snapshot_load_audit,
)
from gondola.operators.lookup import DEFAULT_SEARCH_LIMIT, product_catalogue, product_search
from gondola.plans.storage import read_if_present, staged
from gondola.schema import (
    MERCHANT_KEY_COLUMNS,
    RAW_BRANCH_COLUMNS,
    RAW_PRICE_COLUMNS,
    TABLE_BRANCHES,
    TABLE_MERCHANTS,
    TABLE_PRICES,
)
from gondola.sources.archive import archive_manifest, decode_members, find_archives
from gondola.sources.extract import Snapshot, extract_branches, extract_merchants, extract_prices
from gondola.sources.feed import Feed
from gondola.sources.routing import member_candidates, member_routing

SNAPSHOTS = "snapshots"
MARKER = "_published"
TABLES = (TABLE_MERCHANTS, TABLE_BRANCHES, TABLE_PRICES)
QUARANTINE = "price_quarantine"
LOAD_AUDIT = "load_audit"
CLUSTER_KEYS = ("productos_ean", "id_comercio", "id_sucursal")


class ArchiveRejected(RuntimeError):
    """The archive failed validation; the current snapshot was kept."""


@dataclass(frozen=True)
class PublishedSnapshot:
    location: str
    archive: str
    seq: int


def _markers(spark: SparkSession, root: str) -> DataFrame | None:
    reader = spark.read.schema("location string, archive string, seq long, published_at string").format("json")
    return read_if_present(reader, f"{root.rstrip('/')}/{SNAPSHOTS}/*/{MARKER}")


def current_snapshot(spark: SparkSession, root: str) -> PublishedSnapshot | None:
    """The newest completely published snapshot under ``root``, if any."""
    markers = _markers(spark, root)
    if markers is None:
        return None
    row = markers.orderBy(F.desc("seq"), F.desc("location")).first()
    return None if row is None else PublishedSnapshot(row["location"], row["archive"], row["seq"])


def read_side_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table written next to the current snapshot (``products``, ``price_quarantine``, ``load_audit``)."""
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return spark.read.parquet(f"{snap.location}/{name}")


def read_snapshot(spark: SparkSession, root: str) -> Snapshot:
    snap = current_snapshot(spark, root)
    if snap is None:
        raise FileNotFoundError(f"no published snapshot under {root}")
    return Snapshot(
        prices=spark.read.parquet(f"{snap.location}/{TABLE_PRICES}"),
        branches=spark.read.parquet(f"{snap.location}/{TABLE_BRANCHES}"),
        merchants=spark.read.parquet(f"{snap.location}/{TABLE_MERCHANTS}"),
    )


# Distinct products, written next to the three tables so that searches need not scan all price lines.
TABLE_PRODUCTS = "products"

# Rows per clustered price file: about 100-200 MB of Parquet.
ROWS_PER_FILE = 4_000_000


def cluster_by_ean(prices: DataFrame, partitions: int) -> DataFrame:
    """Range-partition and sort prices by EAN.

    The secondary keys let the range partitioner split a hot EAN over
    several files while the files stay ordered by EAN.
    """
    keys = [F.col(c).asc_nulls_last() for c in CLUSTER_KEYS]
    return prices.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def publish_snapshot(
    spark: SparkSession,
    root: str,
    archive: str,
    tables: Snapshot,
    side_tables: dict[str, DataFrame] | None = None,
    stage: bool = True,
) -> DataFrame:
    """Write the three tables as one snapshot and mark it published.

    ``side_tables`` (such as the price quarantine and the load audit) are
    written into the same snapshot folder before the marker.  Returns
    (table_name, row_count, snapshot_archive) for the three published tables.
    """
    root = root.rstrip("/")
    previous = current_snapshot(spark, root)
    seq = 0 if previous is None else previous.seq + 1
    location = f"{root}/{SNAPSHOTS}/{seq:08d}-{archive}-{uuid.uuid4().hex[:8]}"
    # Stage the decoded rows once: range partitioning samples its input first,
    # and the staged row count sizes the clustered files.
    prices = tables.prices.checkpoint() if stage else tables.prices
    files = max(1, -(-prices.count() // ROWS_PER_FILE))
    (
        cluster_by_ean(prices, files)
        .write.mode("error")
        .option("parquet.bloom.filter.enabled#productos_ean", "true")
        .parquet(f"{location}/{TABLE_PRICES}")
    )
    tables.branches.write.mode("error").parquet(f"{location}/{TABLE_BRANCHES}")
    tables.merchants.write.mode("error").parquet(f"{location}/{TABLE_MERCHANTS}")
    products = product_catalogue(spark.read.parquet(f"{location}/{TABLE_PRICES}"))
    products.write.mode("error").parquet(f"{location}/{TABLE_PRODUCTS}")
    for name, df in (side_tables or {}).items():
        df.write.mode("error").parquet(f"{location}/{name}")
    counts = [
        (name, spark.read.parquet(f"{location}/{name}").count(), archive) for name in TABLES
    ]
    marker = spark.createDataFrame(
        [(location, archive, seq)], "location string, archive string, seq long"
    ).withColumn("published_at", F.current_timestamp().cast("string"))
    marker.coalesce(1).write.mode("error").json(f"{location}/{MARKER}")
    return spark.createDataFrame(counts, "table_name string, row_count long, snapshot_archive string")


def archive_feed(spark: SparkSession, location: str, validate: bool = False, stage: bool = False) -> Feed:
    """Feed line tables decoded straight from the archive(s) at ``location``.

    With ``validate`` the listing is checked before anything is decoded
    (``ArchiveRejected`` on a blocking problem).  With ``stage`` the decoded
    lines of each table are stored, so everything derived from them reads those
    instead of decoding again.
    """
    manifest = staged(archive_manifest(find_archives(spark, location)), "manifest")
    if validate:
        reject(loading_problems(manifest))
    return manifest_feed(manifest, stage)


def manifest_feed(manifest: DataFrame, stage: bool = False) -> Feed:
    """Feed line tables of the archives that ``manifest`` (of ``archive_manifest``) lists."""
    members = manifest.where(F.col("problem").isNull() & F.col("inner_zip").isNotNull())
    routing = member_routing(members)
    paths = members.select("archive", "archive_path").distinct()

    def located(candidates: DataFrame, kind: str) -> DataFrame:
        found = candidates.where(F.col("table_kind") == kind).select("archive", "inner_zip", "member_path")
        return found.join(paths, "archive")

    headers = routing.where(F.col("table_kind") == TABLE_MERCHANTS).join(
        members.select("archive", "inner_zip", "member_path", "header_columns"), ["archive", "inner_zip", "member_path"]
    )
    names = headers.select(F.explode("header_columns").alias("name")).distinct().collect()
    found = sorted({r["name"] for r in names if r["name"]} - set(MERCHANT_KEY_COLUMNS))
    merchant_columns = [*MERCHANT_KEY_COLUMNS, *found]
    lineage = ["archive", "inner_zip", "member_path", "line_id"]

    def table(candidates: DataFrame, kind: str, columns: list[str]) -> DataFrame:
        lines = decode_members(located(candidates, kind), columns).select(*lineage, *[F.col(f"`{c}`") for c in columns])
        return staged(lines, f"decoded-{kind}") if stage else lines

    # Every price-like member is decoded, stale copies included, so the load audit can count the lines it skips.
    return Feed(
        members=members,
        prices=table(member_candidates(members), TABLE_PRICES, list(RAW_PRICE_COLUMNS)),
        branches=table(routing, TABLE_BRANCHES, list(RAW_BRANCH_COLUMNS)),
        merchants=table(routing, TABLE_MERCHANTS, merchant_columns),
    )


def loading_problems(manifest: DataFrame) -> DataFrame:
    """Why archives must not be loaded: archive, inner_zip, problem; files that cannot be read count too."""
    damaged = manifest.where(F.col("problem").isNotNull()).select("archive", "inner_zip", "problem")
    return blocking_problems(archive_validation(manifest)).unionByName(damaged)


def reject(problems: DataFrame) -> None:
    """Raise ``ArchiveRejected`` if there is any problem."""
    found = problems.limit(20).collect()
    if found:
        listed = ", ".join(f"{r['archive']}:{r['inner_zip']}:{r['problem']}" for r in found)
        raise ArchiveRejected(f"archive rejected, current snapshot kept: {listed}")


def validate_archive(feed: Feed, archive: str | None = None) -> None:
    """Raise ``ArchiveRejected`` if ``archive`` (any archive when None) has a problem that blocks loading."""
    members = feed.members if archive is None else feed.members.where(F.col("archive") == F.lit(archive))
    reject(blocking_problems(archive_validation(members)))


def load_snapshot(spark: SparkSession, archive_location: str, root: str) -> DataFrame:
    """Load one archive file and publish it as the current snapshot.

    Validates first (no retailer ZIP or a retailer ZIP without a price file
    rejects the archive); a corrupt retailer ZIP or malformed file fails the
    decoding job.  In every failure case nothing is published.
    """
    # Validate the listing first, then decode every member once; the tables,
    # quarantine and audit all read the staged lines.
    feed = archive_feed(spark, archive_location, validate=True, stage=True)
    names = [r["archive"] for r in feed.members.select("archive").distinct().collect()]
    if len(names) != 1:
        raise ArchiveRejected(f"expected one archive at {archive_location}, found {len(names)}")
    archive = names[0]
    tables = Snapshot(
        prices=extract_prices(feed, archive, lineage=()),
        branches=extract_branches(feed, archive),
        merchants=extract_merchants(feed, archive),
    )
    side = {
        QUARANTINE: price_quarantine(routed_price_lines(feed, archive)).drop("archive"),
        LOAD_AUDIT: snapshot_load_audit(feed, archive),
    }
    return publish_snapshot(spark, root, archive, tables, side, stage=False)


def search_products(spark: SparkSession, root: str, text: str | None, limit: int = DEFAULT_SEARCH_LIMIT) -> DataFrame:
    """``product_search`` on the current snapshot; reads its table of distinct products, not the price lines."""
    return product_search(read_side_table(spark, root, TABLE_PRODUCTS), text, limit)


def ean_point_lookup(spark: SparkSession, root: str, ean: str | None) -> DataFrame:
    """Every stored price row of one EAN in the current snapshot (no price filter)."""
    prices = read_snapshot(spark, root).prices
    if ean is None:
        return prices.where(F.lit(False))
    return prices.where(F.col("productos_ean") == F.lit(ean))
