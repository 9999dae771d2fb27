"""Feed archives: a ZIP of retailer ZIPs of pipe-delimited files.

The archive is read by Spark tasks, never by the driver:

1. ``archive_listing`` lists each archive's outer entries (one task per
   archive) - the same layout as the ``feed_members`` table.
2. ``archive_manifest`` adds, per retailer ZIP, its members and their header
   lines (one task per retailer ZIP).  Routing then runs on the manifest with
   ``gondola.sources.routing``.
3. ``decode_members`` parses the routed members of each retailer ZIP in its
   own task and yields feed lines with their lineage, in bounded chunks.

Tasks open the archive by path, then the retailer ZIP inside it, then the
member inside that, streaming all the way; nothing is copied to local disk.
``gondola.sources.files`` opens them on any storage that all executors reach.

Damaged files don't stop a listing: their entries carry a ``problem`` instead.
"""

from __future__ import annotations

import csv
import re
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gondola.sources.delimited import SEPARATOR, feed_rows, header_names, read_tables
from gondola.sources.files import open_file
from gondola.sources.routing import TABLE_WORDS

_DAY_IN_NAME = re.compile(r"(\d{8})")

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("archive_path", T.StringType()),
        T.StructField("archive", T.StringType()),
        T.StructField("feed_date", T.DateType()),
        T.StructField("inner_zip", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("entry_order", T.IntegerType()),
        T.StructField("header", T.StringType()),
        T.StructField("header_columns", T.ArrayType(T.StringType())),
        T.StructField("problem", T.StringType()),
    ]
)
UNREADABLE = "unreadable"


def find_archives(spark: SparkSession, location: str) -> DataFrame:
    """One row per ``*.zip`` file at ``location`` (a file or a folder): archive_path, archive."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.zip")
        .load(location)
        .select("path")
    )
    return files.select(
        F.col("path").alias("archive_path"),
        F.substring_index("path", "/", -1).alias("archive"),
    )


def _feed_date(archive: str):
    m = _DAY_IN_NAME.search(archive)
    if not m:
        return None
    try:
        return pd.Timestamp(m.group(1)).date()
    except ValueError:
        return None


def _header(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[str | None, list[str] | None, str | None]:
    """Header text without quotes, header names and problem of a member that may be one of the feed's tables."""
    name = info.filename.rpartition("/")[2].lower()
    if info.is_dir() or not any(word in name for word in TABLE_WORDS):
        return None, None, None
    try:
        with zf.open(info) as f:
            names = header_names(feed_rows(f))
    except (csv.Error, UnicodeDecodeError, zipfile.BadZipFile, zlib.error):
        return None, None, UNREADABLE
    return SEPARATOR.join(names or []), names, None


def _list_outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive_path, archive in zip(batch["archive_path"], batch["archive"]):
            day = _feed_date(archive)
            try:
                with open_file(archive_path) as file, zipfile.ZipFile(file) as outer:
                    rows = [(archive_path, archive, day, e.filename, None, i, None, None, None) for i, e in enumerate(outer.infolist())]
                rows = rows or [(archive_path, archive, day, None, None, None, None, None, None)]
            except zipfile.BadZipFile:
                rows = [(archive_path, archive, day, None, None, None, None, None, UNREADABLE)]
            yield pd.DataFrame(rows, columns=LISTING_SCHEMA.fieldNames())


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lead in zip(batch["archive_path"], batch["archive"], batch["feed_date"], batch["inner_zip"]):
            try:
                with open_file(lead[0]) as file, zipfile.ZipFile(file) as outer, outer.open(lead[3]) as raw:
                    with zipfile.ZipFile(raw) as zf:
                        rows = [(*lead, info.filename, i, *_header(zf, info)) for i, info in enumerate(zf.infolist())]
            except (zipfile.BadZipFile, zlib.error):
                rows = [(*lead, None, None, None, None, UNREADABLE)]
            yield pd.DataFrame(rows, columns=LISTING_SCHEMA.fieldNames())


def archive_listing(archives: DataFrame) -> DataFrame:
    """Outer entries of each archive (member_path NULL), one task per archive."""
    numbered = archives.withColumn("_i", F.row_number().over(_by_name()) - 1)
    n = max(1, archives.count())
    return numbered.repartitionById(n, "_i").drop("_i").mapInPandas(_list_outer, LISTING_SCHEMA)


def _by_name():
    from pyspark.sql import Window

    return Window.orderBy("archive_path")


def archive_manifest(archives: DataFrame) -> DataFrame:
    """Outer entries plus the members (with header lines) of every retailer ZIP.

    Layout of ``feed_members`` plus ``archive_path``; ``published_at`` and
    ``entry_id`` are not known from the files and are left NULL.
    """
    outer = archive_listing(archives).checkpoint()
    zips = outer.where(F.col("inner_zip").endswith(".zip"))
    work = zips.withColumn("_i", F.row_number().over(_work_order()) - 1)
    n = max(1, zips.count())
    members = work.repartitionById(n, "_i").drop("_i").mapInPandas(_list_members, LISTING_SCHEMA)
    listing = outer.unionByName(members)
    return listing.select(
        F.lit(None).cast("long").alias("entry_id"),
        "archive",
        "feed_date",
        F.lit(None).cast("timestamp").alias("published_at"),
        "inner_zip",
        "member_path",
        "entry_order",
        "header",
        "archive_path",
        "header_columns",
        "problem",
    )


def _work_order():
    from pyspark.sql import Window

    return Window.orderBy("archive", "entry_order", "inner_zip")


def _decoder(columns: list[str]):
    out_cols = ["archive", "inner_zip", "member_path", "line_id", *columns]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.to_pandas() for b in batches):
            for (archive_path, archive, inner), group in batch.groupby(
                ["archive_path", "archive", "inner_zip"], sort=False
            ):
                with open_file(archive_path) as file, zipfile.ZipFile(file) as outer, outer.open(inner) as raw:
                    with zipfile.ZipFile(raw) as zf:
                        for member in group["member_path"]:
                            with zf.open(member) as f:
                                src = f"{archive}/{inner}/{member}"
                                for table in read_tables(f, columns, source=src):
                                    own = {"archive": archive, "inner_zip": inner, "member_path": member}
                                    values = {name: pa.array([value] * len(table), pa.string()) for name, value in own.items()}
                                    values |= {"line_id": table["line_no"]} | {c: table[c] for c in columns}
                                    yield from pa.table({c: values[c] for c in out_cols}).combine_chunks().to_batches()

    return decode


def decode_members(routed: DataFrame, columns: list[str]) -> DataFrame:
    """Lines of the given members, one task per retailer ZIP.

    ``routed`` has archive_path, archive, inner_zip, member_path (one row per
    member to read).  Output: archive, inner_zip, member_path, line_id (the data
    row's position in its member) and ``columns`` as text, bound by header name.
    """
    zips = routed.select("archive_path", "archive", "inner_zip").distinct()
    numbered = zips.withColumn("_i", F.row_number().over(_zip_order()) - 1)
    n = max(1, zips.count())
    work = (
        routed.join(numbered, ["archive_path", "archive", "inner_zip"])
        .repartitionById(n, "_i")
        .sortWithinPartitions("_i", "member_path")
        .drop("_i")
    )
    schema = T.StructType(
        [
            T.StructField("archive", T.StringType()),
            T.StructField("inner_zip", T.StringType()),
            T.StructField("member_path", T.StringType()),
            T.StructField("line_id", T.LongType()),
            *[T.StructField(c, T.StringType()) for c in columns],
        ]
    )
    return work.mapInArrow(_decoder(list(columns)), schema)


def _zip_order():
    from pyspark.sql import Window

    return Window.orderBy("archive", "inner_zip")
