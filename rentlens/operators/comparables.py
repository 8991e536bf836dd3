"""Comparable flats: the nearest offers with as many rooms.

The search is exact and has no limit on distance. Places are points on a sphere, and
space is cut into cubes whose sides double from level to level, so neither the poles nor
the date line need care. The smallest cube around a flat that holds more than k offers
tells how far its k nearest can be at most; the cubes next to it on the following level
hold everything within that distance.

Flats at the same point share one search, and of the offers at one point only the first
k + 1 can matter, so a point that very many listings give as theirs stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.config import EARTH_RADIUS_M
from rentlens.functions import geo

SIDE_M = 64.0  # of the smallest cubes
TOP = 18  # the level at which one cube holds the globe
CUBE = ("level", "cx", "cy", "cz")
POINT = ("rooms", "latitude", "longitude")


def _located(listings: DataFrame) -> DataFrame:
    known = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in POINT]
    return listings.filter(known[0] & known[1] & known[2])


def _with_place(points: DataFrame) -> DataFrame:
    """Add x, y and z in metres, none below 0, and the smallest cube bx, by, bz."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = points.withColumns({c: (v + 1.0) * EARTH_RADIUS_M for c, v in axes.items()})
    return points.withColumns({f"b{c}": F.floor(F.col(c) / SIDE_M).cast("int") for c in "xyz"})


def _cube(level: Column, *shift: int) -> Column:
    """The cube of a level around the smallest cube, or one next to it."""
    at = [(F.call_function("shiftright", F.col(f"b{c}"), level) + d).alias(f"c{c}") for c, d in zip("xyz", shift or (0, 0, 0))]
    return F.struct(level.alias("level"), *at)


def _side(level: str) -> Column:
    return SIDE_M * F.pow(F.lit(2.0), F.col(level))


def _square(x: Column) -> Column:
    return x * x


def _to_cube(side: Column, farthest: bool) -> Column:
    """Squared distance from x, y, z to the farthest corner, or the nearest point, of the cube cx, cy, cz."""
    total = F.lit(0.0)
    for c in "xyz":
        below, above = F.col(c) - F.col(f"c{c}") * side, (F.col(f"c{c}") + 1) * side - F.col(c)
        total += _square(F.greatest(below, above) if farthest else F.greatest(-below, -above, F.lit(0.0)))
    return total


def _all_cubes() -> Column:
    return F.inline(F.transform(F.sequence(F.lit(0), F.lit(TOP)), lambda level: _cube(level)))


def comparable_listings(flats: DataFrame, offers: DataFrame, k: int = 10) -> DataFrame:
    """The k nearest offers with the same rooms for each flat, itself left out.

    Both tables have source, external_id, rooms, latitude and longitude, offers also
    monthly_rent and area; a listing has one row. Rows without rooms or a point take no
    part. Distances are great circles in metres; ties go to the smaller source, then
    external_id. The rent per square metre is null without a positive area.
    """
    flats, offers = _located(flats).select("source", "external_id", *POINT), _located(offers)
    at_point = Window.partitionBy(*POINT).orderBy("source", "external_id")
    area = F.when((F.col("area") > 0) & ~F.isnan("area"), F.col("area"))
    offer = F.struct(
        F.col("source").alias("comp_source"), F.col("external_id").alias("comp_external_id"),
        F.col("monthly_rent").alias("comp_rent"), (F.col("monthly_rent") / area).alias("comp_rent_m2"),
    )
    offers = offers.withColumn("_n", F.row_number().over(at_point)).filter(F.col("_n") <= k + 1)
    offers = _with_place(offers.select(*POINT, offer.alias("offer")))
    # A fixed number of partitions: points are small, but the work on each is not.
    slots = int(flats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = _with_place(flats.select(*POINT).repartition(slots, *POINT).distinct())

    # The level of the smallest cube with more than k offers; looked up once per smallest cube.
    own = ["rooms", "bx", "by", "bz"]
    full = offers.select("rooms", _all_cubes()).groupBy("rooms", *CUBE).count().filter(F.col("count") > k).drop("count")
    levels = points.select(*own).distinct().select(*own, _all_cubes()).join(full, ["rooms", *CUBE]).groupBy(*own).agg(F.min("level").alias("_full"))
    points = points.join(levels, own, "left")

    # No more than the full cube's farthest corner away; the cubes around, on the next level, reach that far.
    points = points.select(*POINT, "x", "y", "z", "bx", "by", "bz", "_full", F.inline(F.array(_cube(F.coalesce("_full", F.lit(TOP))))))
    reach = F.when(F.col("_full").isNotNull(), _to_cube(_side("level"), farthest=True) * 1.001 + 1.0).otherwise(float("inf"))
    points = points.withColumn("_reach", reach).drop(*CUBE)
    level = F.least(F.coalesce("_full", F.lit(TOP)) + 1, F.lit(TOP))
    around = F.array(*[_cube(level, i, j, l) for i in (-1, 0, 1) for j in (-1, 0, 1) for l in (-1, 0, 1)])
    wanted = points.select(*POINT, "x", "y", "z", "_reach", F.inline(around)).filter(_to_cube(_side("level"), farthest=False) <= F.col("_reach"))
    there = offers.select(
        "rooms", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"), *[F.col(c).alias(f"_{c}") for c in "xyz"], "offer", _all_cubes()
    )
    apart = sum((_square(F.col(c) - F.col(f"_{c}")) for c in "xyz"), F.lit(0.0))
    pairs = wanted.join(there, ["rooms", *CUBE]).filter(apart <= F.col("_reach"))
    pairs = pairs.select(*POINT, geo.haversine_m(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("distance_m"), "offer")
    nearest = Window.partitionBy(*POINT).orderBy("distance_m", "offer.comp_source", "offer.comp_external_id")
    pairs = pairs.withColumn("_n", F.row_number().over(nearest)).filter(F.col("_n") <= k + 1)
    found = pairs.groupBy(*POINT).agg(F.sort_array(F.collect_list(F.struct("_n", "distance_m", "offer"))).alias("_found"))

    def other(x: Column) -> Column:
        return (x["offer"]["comp_source"] != F.col("source")) | (x["offer"]["comp_external_id"] != F.col("external_id"))

    rows = flats.join(found, list(POINT)).select("source", "external_id", F.posexplode(F.slice(F.filter("_found", other), 1, k)).alias("_at", "_c"))
    return rows.select(
        "source", "external_id", (F.col("_at") + 1).alias("rank"), "_c.offer.comp_source", "_c.offer.comp_external_id",
        "_c.distance_m", "_c.offer.comp_rent", "_c.offer.comp_rent_m2",
    )
