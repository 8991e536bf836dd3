"""Spatial enrichment: nearest transit station and distance to the centre.

Nearest station is an exact search without a cross join and without a row per
pair. The stations around each grid cell (its own and the eight next to it) are
gathered into one array per cell, so a point meets its candidates in a single join
on its cell, and the winner is picked inside the row. It is accepted once it is
provably nearer (by 1 m, so rounding cannot change the winner) than anything
outside the searched block; the few points left over look in coarser cells. The
last level's block spans the whole globe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.config import CITY, EARTH_RADIUS_M
from rentlens.functions import geo

# (latitude step, longitude step) of each grid level, in degrees. The last
# level has three cells per axis, so its 3x3 block is the whole globe.
GRID_LEVELS = ((0.04, 0.06), (0.64, 0.96), (90.0, 120.0))

# Largest ratio of spherical to geodesic distance between any two candidates.
SPHERE_SLACK = 1.012

STATION_PAYLOAD = ("station_id", "station_name", "line_name", "transport_type")
_BEST = f"struct<r:double,id:string,d:double,station:struct<{','.join(f'{c}:string' for c in STATION_PAYLOAD)}>>"


def station_points(stations: DataFrame) -> DataFrame:
    """Stations as (id, payload, s_lat, s_lon); rows without a point are skipped."""
    return stations.select(
        F.col("id").alias("station_id"),
        F.col("name").alias("station_name"),
        "line_name",
        "transport_type",
        F.col("location.lat").alias("s_lat"),
        F.col("location.lon").alias("s_lon"),
    ).filter(F.col("s_lat").isNotNull() & F.col("s_lon").isNotNull())


def _cells(lat: Column, lon: Column, lat_step: float, lon_step: float):
    """Row and column of a point's grid cell. The pole is in the last row; 180 degrees east is column 0, as west."""
    return (
        F.least(F.floor((lat + F.lit(90.0)) / F.lit(lat_step)), F.lit(round(180.0 / lat_step) - 1)).cast("long"),
        F.pmod(F.floor((lon + F.lit(180.0)) / F.lit(lon_step)), F.lit(round(360.0 / lon_step))).cast("long"),
    )


def nearest_station(
    points: DataFrame,
    stations: DataFrame,
    keys: list[str],
    metric: str = "ellipsoid",
    rank_rounded: bool = True,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """The nearest station of each point: ``keys``, station payload, ``distance``.

    ``rank_rounded`` ranks by distance rounded to whole metres (ties to the
    smallest station id); otherwise by the exact distance, then id. Points
    with a NULL coordinate, and all points when there are no stations, yield
    no row.
    """
    if metric not in ("ellipsoid", "sphere"):
        raise ValueError(f"unknown metric {metric!r}")
    here = points.filter(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    # A fixed number of partitions: these rows are small, but the work on each is not.
    slots = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    here = here.select(*keys, lat, lon).repartition(slots, *keys)
    here = here.groupBy(*keys).agg(F.min(lat).alias("_lat"), F.min_by(lon, lat).alias("_lon")).withColumn(
        "_best", F.lit(None).cast(_BEST)
    )
    for lat_step, lon_step in GRID_LEVELS:
        here = _search_level(here, station_points(stations), keys, metric, rank_rounded, lat_step, lon_step)
    return here.filter(F.col("_best").isNotNull()).select(
        *keys, *[F.col(f"_best.station.{c}").alias(c) for c in STATION_PAYLOAD], F.col("_best.d").alias("distance")
    )


def _search_level(
    points: DataFrame, stations: DataFrame, keys: list[str], metric: str, rank_rounded: bool, lat_step: float, lon_step: float
) -> DataFrame:
    """Fill ``_best`` of the points that lack one from the stations around their cell, where that is certain.

    ``points`` are partitioned by their keys, so the few near-ties of a point are
    ranked where they are.
    """
    n_lon = int(round(360.0 / lon_step))
    ci, cj = _cells(F.col("s_lat"), F.col("s_lon"), lat_step, lon_step)
    around = F.array_distinct(F.array(*[
        F.struct((ci + di).alias("ci"), F.pmod(cj + dj, F.lit(n_lon)).alias("cj")) for di in (-1, 0, 1) for dj in (-1, 0, 1)
    ]))
    place = F.struct(*_unit_vector(F.col("s_lat"), F.col("s_lon")), "s_lat", "s_lon", *STATION_PAYLOAD)
    cells = stations.select(F.explode(around).alias("_cell"), place.alias("_s"))
    cells = cells.groupBy(F.col("_cell.ci").alias("_ci"), F.col("_cell.cj").alias("_cj")).agg(F.collect_list("_s").alias("_near"))

    # Points that are done get keys that no cell has, spread out in case the join shuffles.
    ci, cj = _cells(F.col("_lat"), F.col("_lon"), lat_step, lon_step)
    done = F.col("_best").isNotNull()
    found = points.withColumns({"_ci": F.when(done, -2 - F.pmod(F.hash(*keys), F.lit(1 << 20))).otherwise(ci), "_cj": cj})
    clear = F.lit(float("inf"))
    if lat_step < 90.0:
        low, left = ci * lat_step - 90.0, cj * lon_step - 180.0
        clear = geo.block_clearance_m(
            F.col("_lat"), F.col("_lon"), low - lat_step, low + 2 * lat_step, left - lon_step, left + 2 * lon_step
        )
    found = found.withColumns({"_clear": clear, "_at": F.struct(*_unit_vector(F.col("_lat"), F.col("_lon")))})
    found = found.join(cells, ["_ci", "_cj"], "left")

    # Squared chords order stations as distances do, at little cost for each candidate.
    def chord(s: Column) -> Column:
        x, y, z = (s[c] - F.col("_at")[c] for c in "xyz")
        return x * x + y * y + z * z

    least = F.sqrt(F.array_min(F.transform("_near", chord)))
    found = found.withColumn("_reach", F.pow(least * SPHERE_SLACK + 2.0 / EARTH_RADIUS_M, 2))
    found = found.withColumn("_s", F.explode_outer(F.filter("_near", lambda s: chord(s) <= F.col("_reach"))))
    found = found.select(*keys, "_lat", "_lon", "_best", "_clear", "_s.*")
    if metric == "ellipsoid":
        found = geo.with_geodesic(found, "_lat", "_lon", "s_lat", "s_lon", "_d")
    else:
        found = found.withColumn("_d", geo.haversine_m(F.col("_lat"), F.col("_lon"), F.col("s_lat"), F.col("s_lon")))
    rank = F.bround("_d", 0) if rank_rounded else F.col("_d")
    new = F.when(F.col("station_id").isNotNull(), F.struct(rank.alias("r"), F.col("station_id").alias("id"), F.col("_d").alias("d"), F.struct(*STATION_PAYLOAD).alias("station")))
    found = found.groupBy(*keys).agg(
        F.min("_lat").alias("_lat"), F.min("_lon").alias("_lon"), F.min("_best").alias("_best"), F.min("_clear").alias("_clear"), F.min(new).alias("_new")
    )
    certain = F.when(F.col("_new.d") + 1.0 <= F.col("_clear"), F.col("_new"))
    return found.select(*keys, "_lat", "_lon", F.coalesce("_best", certain).alias("_best"))


def _unit_vector(lat: Column, lon: Column) -> list[Column]:
    """The point's place on a sphere of radius 1."""
    p, q = F.radians(lat), F.radians(lon)
    return [(F.cos(p) * F.cos(q)).alias("x"), (F.cos(p) * F.sin(q)).alias("y"), F.sin(p).alias("z")]


def nearest_station_for_listings(located: DataFrame, stations: DataFrame) -> DataFrame:
    """Each located listing's nearest station on the WGS 84 ellipsoid, whole metres."""
    best = nearest_station(located, stations, ["source", "external_id"], metric="ellipsoid", rank_rounded=True)
    return best.select(
        "source",
        "external_id",
        "station_id",
        "station_name",
        "line_name",
        "transport_type",
        F.bround("distance", 0).cast("int").alias("distance_m"),
    )


def with_station(rows: DataFrame, nearest: DataFrame) -> DataFrame:
    """Put each listing's nearest station in place of the scraped one; defaults for line and type without one."""
    n = nearest.select("source", "external_id", "station_name", "line_name", F.col("transport_type").alias("_type"), "distance_m", F.lit(True).alias("_matched"))
    matched = F.col("_matched").isNotNull()
    return rows.join(n, ["source", "external_id"], "left").withColumns({
        "metro": F.when(matched, F.col("station_name")).otherwise(F.col("metro")),
        "metro_line": F.when(matched, F.col("line_name")).otherwise(F.lit("unknown")),
        "transport_type": F.when(matched, F.col("_type")).otherwise(F.lit("metro")),
        "metro_distance_m": F.when(matched, F.col("distance_m")).otherwise(F.col("metro_distance_m")),
    }).drop("station_name", "line_name", "_type", "distance_m", "_matched")


def enrich_listings(scanned: DataFrame, nearest: DataFrame) -> DataFrame:
    """Computed station and metres beat scraped ones; defaults for line and type."""
    return with_station(scanned, nearest).select(
        "source", "external_id", "monthly_rent", "latitude", "longitude", "metro", "metro_line", "transport_type", "metro_distance_m"
    )


def with_center_distance(df: DataFrame, out: str = "distance_to_center_m") -> DataFrame:
    """Add the whole-metre WGS 84 distance to the city centre (NULL without coordinates)."""
    df = df.withColumns({"_c_lat": F.lit(CITY.center_lat), "_c_lon": F.lit(CITY.center_lon)})
    df = geo.with_geodesic(df, "latitude", "longitude", "_c_lat", "_c_lon", "_c_d")
    return df.withColumn(out, F.bround("_c_d", 0).cast("int")).drop("_c_lat", "_c_lon", "_c_d")


def center_distance(scanned: DataFrame) -> DataFrame:
    return with_center_distance(scanned.select("source", "external_id", "latitude", "longitude"))


def sphere_center_distance(lat: Column, lon: Column) -> Column:
    """Haversine metres to the centre, one decimal (half to even)."""
    d = geo.haversine_m(lat, lon, F.lit(CITY.center_lat), F.lit(CITY.center_lon))
    return F.bround(d, 1)


def fill_center_distance(items: DataFrame) -> DataFrame:
    """Keep a supplied centre distance; otherwise compute it on a sphere from coordinates."""
    computed = F.when(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        sphere_center_distance(F.col("latitude"), F.col("longitude")),
    )
    return items.withColumn("distance_to_center_m", F.coalesce(F.col("distance_to_center_m"), computed))


def resolve_request_station(items: DataFrame, stations: DataFrame) -> DataFrame:
    """Overwrite station, line, type and metres of located requests by the nearest station on a sphere."""
    keys = ["batch_id", "position"]
    best = nearest_station(items, stations, keys, metric="sphere", rank_rounded=False)
    best = best.select(
        *keys,
        F.col("station_name").alias("_s_name"),
        F.col("line_name").alias("_s_line"),
        F.col("transport_type").alias("_s_type"),
        F.bround("distance", 0).alias("_s_dist"),
        F.lit(True).alias("_matched"),
    )
    j = items.join(best, keys, "left")
    m = F.col("_matched").isNotNull()
    return j.withColumns({
        "metro": F.when(m, F.col("_s_name")).otherwise(F.col("metro")),
        "metro_line": F.when(m, F.col("_s_line")).otherwise(F.col("metro_line")),
        "transport_type": F.when(m, F.col("_s_type")).otherwise(F.col("transport_type")),
        "metro_distance_m": F.when(m, F.col("_s_dist")).otherwise(F.col("metro_distance_m")),
    }).drop("_s_name", "_s_line", "_s_type", "_s_dist", "_matched")
