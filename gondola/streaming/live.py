"""Live price snapshot as retailer ZIPs land.

Price lines arrive in the order in which their retailer ZIPs were published, and one
ZIP's lines may be spread over several micro-batches.  Each batch appends its cleaned
price lines, its landings (retailer ZIP, feed day, time of publication) and, if asked
for, the minimum price of every product and banner in it.  A commit mark written last
makes all of them visible at once.  Readers use one committed attempt per batch id, so
a batch replayed after a restart never duplicates lines, and nothing written is ever
overwritten.

A landing is whole once a later one has begun.  The live view shows, per retailer ZIP,
the lines of the newest feed day among its whole landings: a newer day replaces the
retailer's lines in one step, and an older day landing late is stored but never shown.
A day counts even if none of its lines belongs to the price member that is read.

Chain minima are the least of the batches' minima over the same landings, so nothing
has to be recomputed, or put in order, when price and merchant lines land side by side.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gondola.functions.ids import clean_id
from gondola.functions.prices import is_valid_price
from gondola.operators.skew import broadcast_if_small
from gondola.plans.storage import read_if_present
from gondola.schema import TABLE_MERCHANTS, TABLE_PRICES
from gondola.sources.extract import clean_price_columns
from gondola.sources.routing import routed_members

LIVE_PRICE_COLUMNS = (
    "inner_zip",
    "feed_date",
    "productos_ean",
    "id_comercio",
    "id_bandera",
    "id_sucursal",
    "productos_precio_lista",
    "productos_precio_referencia",
    "productos_descripcion",
    "productos_precio_unitario_promo1",
    "productos_precio_unitario_promo2",
)

LANDING = ("inner_zip", "feed_date", "landed_at")
LANDING_SCHEMA = "landed_at timestamp, inner_zip string, feed_date date"
SCHEMAS = {
    "landings": LANDING_SCHEMA,
    "prices": "productos_ean string, id_comercio string, id_bandera string, id_sucursal string, "
    "productos_precio_lista double, productos_precio_referencia double, productos_descripcion string, "
    f"productos_precio_unitario_promo1 double, productos_precio_unitario_promo2 double, {LANDING_SCHEMA}",
    "minima": f"id_comercio string, id_bandera string, productos_ean string, precio_minimo double, {LANDING_SCHEMA}",
    "merchants": "id_comercio string, id_bandera string, comercio_bandera_nombre string, inner_zip string, feed_date date",
}
LARGE_TABLES = ("prices", "minima")  # the others hold a row per landing or banner
COMMIT_SCHEMA = "batch_id long, attempt string"


def _write_batch(tables: dict[str, DataFrame], live_root: str, stream: str, batch_id: int) -> None:
    """Append a batch's tables, then the mark that makes them visible."""
    attempt = uuid.uuid4().hex
    for name, df in tables.items():
        path = f"{live_root}/{name}/batch_id={batch_id}/attempt={attempt}"
        if name in LARGE_TABLES:
            # Rows of a retailer's day share files; adaptive execution splits large retailers over several.
            df.hint("rebalance", "inner_zip", "feed_date").write.partitionBy("inner_zip", "feed_date").parquet(path)
        else:
            df.repartition(1).write.parquet(path)
    mark = next(iter(tables.values())).sparkSession.createDataFrame([(batch_id, attempt)], COMMIT_SCHEMA)
    mark.coalesce(1).write.json(f"{live_root}/commits/{stream}/{batch_id}-{attempt}")


def _read(spark: SparkSession, live_root: str, stream: str, *names: str) -> list[DataFrame]:
    """A stream's tables as of one moment: rows of committed attempts only, one attempt per batch id."""
    commits = read_if_present(spark.read.schema(COMMIT_SCHEMA).format("json"), f"{live_root}/commits/{stream}/*")
    if commits is None:
        raise FileNotFoundError(f"no live {stream} under {live_root}")
    chosen = broadcast_if_small(commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt")))
    tables = []
    for name in names:
        reader = spark.read.schema(f"{SCHEMAS[name]}, {COMMIT_SCHEMA}").option("basePath", f"{live_root}/{name}")
        rows = read_if_present(reader.format("parquet"), f"{live_root}/{name}/batch_id=*")
        if rows is None:
            raise FileNotFoundError(f"the live stream under {live_root} does not keep {name}")
        tables.append(rows.join(chosen, ["batch_id", "attempt"], "left_semi"))
    return tables


def current_landings(landings: DataFrame, all_landed: bool = False) -> DataFrame:
    """The whole landings of each retailer ZIP's newest feed day.

    The last landing counts as whole only if ``all_landed`` says that no line is still to come.
    """
    landings = landings.select(*LANDING).distinct()
    if not all_landed:
        last = landings.agg(F.max(F.unix_micros("landed_at"))).first()[0]
        landings = landings.where(F.unix_micros("landed_at") < F.lit(last))
    newest = landings.groupBy("inner_zip").agg(F.max("feed_date").alias("feed_date"))
    return landings.join(newest, ["inner_zip", "feed_date"], "left_semi")


def live_prices(spark: SparkSession, live_root: str, all_landed: bool = False) -> DataFrame:
    """The live price lines; ``all_landed`` as in ``current_landings``."""
    landings, lines = _read(spark, live_root, "prices", "landings", "prices")
    current = broadcast_if_small(current_landings(landings, all_landed))
    return lines.join(current, list(LANDING), "left_semi").select(*LIVE_PRICE_COLUMNS)


def live_chain_min_prices(spark: SparkSession, live_root: str, all_landed: bool = False) -> DataFrame:
    """Each chain's least valid price per product over the live price lines."""
    landings, minima = _read(spark, live_root, "prices", "landings", "minima")
    (merchants,) = _read(spark, live_root, "merchants", "merchants")
    banner = ["inner_zip", "feed_date", "id_comercio", "id_bandera"]
    return (
        minima.join(broadcast_if_small(current_landings(landings, all_landed)), list(LANDING), "left_semi")
        .join(merchants.select(*banner, "comercio_bandera_nombre").distinct(), banner)
        .groupBy("comercio_bandera_nombre", "productos_ean")
        .agg(F.min("precio_minimo").alias("precio_minimo"))
    )


def _landed_at() -> Column:
    """Time of publication; lines without one count as published before all others."""
    return F.coalesce("published_at", F.timestamp_seconds(F.lit(0))).alias("landed_at")


def _price_batch_writer(routing: DataFrame, live_root: str, keep_minima: bool):
    def write(batch: DataFrame, batch_id: int) -> None:
        routed = batch.join(routing, ["archive", "inner_zip", "member_path"], "left_semi")
        lines = routed.select("inner_zip", "feed_date", _landed_at(), *clean_price_columns(routed))
        tables = {"landings": batch.select("inner_zip", "feed_date", _landed_at()).distinct(), "prices": lines}
        if keep_minima:
            counting = lines.where(F.col("productos_ean").isNotNull() & is_valid_price("productos_precio_lista"))
            tables["minima"] = counting.groupBy(*LANDING, "id_comercio", "id_bandera", "productos_ean").agg(
                F.min("productos_precio_lista").alias("precio_minimo")
            )
        _write_batch(tables, live_root, "prices", batch_id)

    return write


def _merchant_batch_writer(routing: DataFrame, live_root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(routing, ["archive", "inner_zip", "member_path"], "left_semi").select(
            "inner_zip",
            "feed_date",
            clean_id("id_comercio").alias("id_comercio"),
            clean_id("id_bandera").alias("id_bandera"),
            "comercio_bandera_nombre",
        )
        _write_batch({"merchants": rows}, live_root, "merchants", batch_id)

    return write


def _routing(members: DataFrame, kind: str) -> DataFrame:
    return broadcast_if_small(routed_members(members, kind).checkpoint())


def start_live_prices(
    spark: SparkSession,
    price_lines: DataFrame,
    members: DataFrame,
    live_root: str,
    checkpoint: str,
    keep_minima: bool = False,
    available_now: bool = True,
):
    """Start the stream that maintains the live prices (and minima) from streaming price lines."""
    writer = price_lines.writeStream.foreachBatch(
        _price_batch_writer(_routing(members, TABLE_PRICES), live_root, keep_minima)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_live_merchants(
    spark: SparkSession,
    merchant_lines: DataFrame,
    members: DataFrame,
    live_root: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Start the stream that keeps the banners' names, which the chain minima need."""
    writer = merchant_lines.writeStream.foreachBatch(
        _merchant_batch_writer(_routing(members, TABLE_MERCHANTS), live_root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
