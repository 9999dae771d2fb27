"""The feed as line tables.

A landed feed is described by four tables, one row per file line or archive
entry, each carrying its lineage (archive, feed day, landing time, inner ZIP
and member path):

* ``feed_members`` - the archive listing, one row per outer entry and per
  member of each inner ZIP, with the member's raw header line;
* ``feed_prices``, ``feed_branches``, ``feed_merchants`` - the lines of the
  price, branch and merchant files, every field as text.

Every reader here is lazy: it returns DataFrames whose filters (for example
``archive = A``) Catalyst pushes into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


FEED_TABLES = ("feed_members", "feed_prices", "feed_branches", "feed_merchants")
REQUEST_TABLES = ("search_requests", "basket_requests", "detail_requests", "user_locations")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


class _Tables:
    """Named tables given as DataFrames or as zero-argument readers, resolved on first use."""

    _names: tuple[str, ...] = ()

    def __init__(self, *args, **kwargs):
        given = dict(zip(self._names, args))
        given.update(kwargs)
        self._sources = {n: given.get(n) for n in self._names}
        self._resolved: dict = {}

    def _get(self, name: str):
        if name not in self._resolved:
            src = self._sources[name]
            self._resolved[name] = src() if callable(src) else src
        return self._resolved[name]


class Feed(_Tables):
    """The four feed line tables of one landing area (read lazily by ``Feed.read``)."""

    _names = ("members", "prices", "branches", "merchants")

    members = property(lambda self: self._get("members"))
    prices = property(lambda self: self._get("prices"))
    branches = property(lambda self: self._get("branches"))
    merchants = property(lambda self: self._get("merchants"))

    @staticmethod
    def read(spark: SparkSession, root: str) -> "Feed":
        return Feed(
            members=lambda: read_table(spark, root, "feed_members"),
            prices=lambda: read_table(spark, root, "feed_prices"),
            branches=lambda: read_table(spark, root, "feed_branches"),
            merchants=lambda: read_table(spark, root, "feed_merchants"),
        )

    def lines(self, kind: str) -> DataFrame:
        return {"prices": self.prices, "branches": self.branches, "merchants": self.merchants}[kind]


class RequestLogs(_Tables):
    """Logged calls of the three lookups, and where shoppers were (read lazily by ``RequestLogs.read``)."""

    _names = ("searches", "baskets", "details", "locations")

    searches = property(lambda self: self._get("searches"))
    baskets = property(lambda self: self._get("baskets"))
    details = property(lambda self: self._get("details"))
    locations = property(lambda self: self._get("locations"))

    @staticmethod
    def read(spark: SparkSession, root: str) -> "RequestLogs":
        return RequestLogs(
            searches=lambda: read_table(spark, root, "search_requests"),
            baskets=lambda: read_table(spark, root, "basket_requests"),
            details=lambda: read_table(spark, root, "detail_requests"),
            locations=lambda: read_table(spark, root, "user_locations"),
        )


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A feed or log table read as a stream of landing Parquet files."""
    schema = read_table(spark, root, name).schema
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = table_path(root, name)
    # A one-character class makes the path a glob: the file source then accepts
    # a single landed file as well as a folder of landing files.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
