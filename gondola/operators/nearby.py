"""Basket comparison in the single branches near the shopper.

Positions become points in space, and space is cut into cubes as wide as the search radius.  A branch within
the radius of a shopper is then in the shopper's cube or in one that touches it, at the poles and across the date
line too.  Branches are entered in all 27 cubes around them, and an equi-join finds the candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gondola.functions.ids import clean_id
from gondola.functions.prices import parse_price
from gondola.operators.chains import CHAIN, EAN, PRICE, priced_lines
from gondola.operators.lookup import BRANCH_KEY, TOTAL_DECIMAL, round_total
from gondola.operators.requests import unique_requests, valid_basket
from gondola.plans.storage import staged
from gondola.schema import TABLE_BRANCHES
from gondola.sources.feed import Feed
from gondola.sources.routing import routed_lines

EARTH_KM = 6371.0


def located(places: DataFrame, latitude: Column, longitude: Column) -> DataFrame:
    """``places`` that have a position on the globe, with ``lat`` and ``lon`` in radians."""
    placed = places.withColumns({"lat": latitude, "lon": longitude})
    on_globe = F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    return placed.where(on_globe).withColumns({"lat": F.radians("lat"), "lon": F.radians("lon")})


def _cubes(width_km: float, around: bool) -> Column:
    """The cube of a position, or with ``around`` all cubes that touch it, as an array of (x, y, z)."""
    flat = EARTH_KM / width_km * F.cos("lat")
    x, y, z = (F.floor(v) for v in (flat * F.cos("lon"), flat * F.sin("lon"), EARTH_KM / width_km * F.sin("lat")))
    steps = (-1, 0, 1) if around else (0,)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in steps for j in steps for k in steps])


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def branch_positions(feed: Feed, archive: str) -> DataFrame:
    """Distinct positions of the archive's branches: the branch key, lat and lon (radians)."""
    lines = routed_lines(feed.branches, feed.members, TABLE_BRANCHES, archive)
    ids = lines.select(*[clean_id(c).alias(c) for c in BRANCH_KEY], "sucursales_latitud", "sucursales_longitud").dropna(subset=list(BRANCH_KEY))
    return located(ids, parse_price("sucursales_latitud"), parse_price("sucursales_longitud")).select(*BRANCH_KEY, "lat", "lon").distinct()


def branches_near(requests: DataFrame, branches: DataFrame, radius_km: float) -> DataFrame:
    """(request_id, branch key, distance_km) of all branches at most ``radius_km`` from a request, to their nearest position."""
    entered = branches.select(*BRANCH_KEY, F.col("lat").alias("b_lat"), F.col("lon").alias("b_lon"), F.explode(_cubes(radius_km, True)).alias("cube"))
    asked = requests.select("request_id", "lat", "lon", _cubes(radius_km, False)[0].alias("cube"))
    apart = great_circle_km(F.col("lat"), F.col("lon"), F.col("b_lat"), F.col("b_lon"))
    near = asked.join(entered, "cube").withColumn("distance_km", apart).where(F.col("distance_km") <= radius_km)
    return near.groupBy("request_id", *BRANCH_KEY).agg(F.min("distance_km").alias("distance_km"))


def nearby_basket_comparison(
    baskets: DataFrame, locations: DataFrame, branches: DataFrame, prices: DataFrame, merchants: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """What each logged basket costs in every branch within ``radius_km`` that stocks all of it.

    ``branches`` are positions as of ``branch_positions``.  Each item takes the branch's lowest counting price.
    """
    asked = unique_requests(baskets).where(valid_basket(F.col("eans"))).select("request_id", "eans")
    placed = located(unique_requests(locations), F.col("latitud"), F.col("longitud")).select("request_id", "lat", "lon")
    near = staged(branches_near(asked.join(placed, "request_id").drop("eans"), branches, radius_km), "near-branches")

    names = merchants.groupBy("id_comercio", "id_bandera").agg(F.min(CHAIN).alias(CHAIN))
    items = asked.select("request_id", F.size("eans").alias("n_items"), F.explode("eans").alias(EAN))
    lowest = (
        priced_lines(prices)
        .join(near.select(*BRANCH_KEY).distinct(), list(BRANCH_KEY), "left_semi")
        .join(items.select(EAN).distinct(), EAN, "left_semi")
        .groupBy(*BRANCH_KEY, EAN)
        .agg(F.min(PRICE).cast(TOTAL_DECIMAL).alias("lowest"))
    )
    # Read back with its known size, so that Spark can split the requests around a busy branch.
    lowest = staged(lowest, "branch-prices")
    return (
        near.join(items, "request_id")
        .join(lowest, [*BRANCH_KEY, EAN])
        .groupBy("request_id", *BRANCH_KEY, "distance_km")
        .agg(F.sum("lowest").alias("total"), F.count(F.lit(1)).alias("found"), F.first("n_items").alias("n_items"))
        .where("found = n_items")
        .join(names, ["id_comercio", "id_bandera"])
        .select("request_id", *BRANCH_KEY, CHAIN, "distance_km", round_total(F.col("total")).alias("total_carrito"))
    )
