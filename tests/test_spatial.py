import numpy as np
import pytest

from rentlens.config import CITY
from rentlens.plans import training_data as jobs
from tests.geodesy import haversine, vincenty
from tests.oracle import assert_same


def _brute_force_nearest(spark, data_dir):
    listings = jobs.scanned(spark, data_dir).filter("latitude IS NOT NULL AND longitude IS NOT NULL").toPandas()
    st = jobs.stations(spark, data_dir).selectExpr("id", "location.lat AS lat", "location.lon AS lon").toPandas()
    out = {}
    for r in listings.itertuples():
        d = vincenty(np.full(len(st), r.latitude), np.full(len(st), r.longitude), st.lat.values, st.lon.values)
        out[(r.source, r.external_id)] = (d, st.id.values)
    return out


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_nearest_station_equals_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _brute_force_nearest(spark, data_dir)
    got = {(r.source, r.external_id): r for r in jobs.nearest_station(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for key, (d, ids) in expected.items():
        r = got[key]
        rounded = np.round(d)
        best = rounded.min()
        # distance within 1 m of the exact rounded geodesic, and the winner is a
        # station whose exact distance is within 1 m of the best
        assert abs(r.distance_m - best) <= 1
        chosen = d[list(ids).index(r.station_id)]
        assert chosen <= d.min() + 1.0


def test_center_distance_matches_geodesic(spark, sf_small):
    rows = jobs.center_distance(spark, sf_small).collect()
    for r in rows:
        if r.latitude is None or r.longitude is None:
            assert r.distance_to_center_m is None
            continue
        exact = vincenty(r.latitude, r.longitude, CITY.center_lat, CITY.center_lon)
        assert abs(r.distance_to_center_m - np.round(exact)) <= 1


def test_known_points(spark):
    from pyspark.sql import functions as F
    from rentlens.functions.geo import haversine_m, with_geodesic

    df = spark.createDataFrame([(55.777, 37.583), (55.805, 37.515), (55.752, 37.601)], "lat double, lon double")
    df = df.withColumns({"clat": F.lit(CITY.center_lat), "clon": F.lit(CITY.center_lon)})
    out = with_geodesic(df, "lat", "lon", "clat", "clon", "e").withColumn(
        "s", haversine_m(F.col("lat"), F.col("lon"), F.col("clat"), F.col("clon"))
    ).collect()
    assert [round(r.s, 1) for r in out] == [3488.6, 8718.7, 1257.2]
    assert [round(r.e, 1) for r in out] == [3496.5, 8740.6, 1261.4]
    for r in out:
        assert abs(r.s - haversine(r.lat, r.lon, CITY.center_lat, CITY.center_lon)) < 1e-6


@pytest.mark.parametrize("name,sql", [
    ("eligible_listings", jobs.ELIGIBLE_LISTINGS_SQL),
    ("training_readiness", jobs.TRAINING_READINESS_SQL),
    ("repair_floors", jobs.REPAIR_FLOORS_SQL),
    ("layout_features", jobs.LAYOUT_FEATURES_SQL),
    ("description_features", jobs.DESCRIPTION_FEATURES_SQL),
])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_training_jobs_match_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)


def test_station_rent_index_matches_sql_over_nearest(spark, sf_mid):
    from tests.oracle import duck, _norm

    nearest = jobs.nearest_station(spark, sf_mid).toPandas()
    got = jobs.station_rent_index(spark, sf_mid).collect()
    con = duck(sf_mid)
    con.register("nearest", nearest)
    expected = con.execute("""
        WITH l AS (
          SELECT source, external_id, area FROM listings
        ), j AS (
          SELECT n.station_id, n.station_name, strftime(s.collected_at, '%Y-%m') AS month,
                 s.source, s.external_id, s.monthly_rent / l.area AS v
          FROM price_snapshots s
          JOIN nearest n USING (source, external_id)
          JOIN l USING (source, external_id)
          WHERE l.area > 0
        )
        SELECT station_id, station_name, month, count(*) AS snapshots,
               count(DISTINCT (source, external_id)) AS listings,
               round_even(quantile_cont(v, 0.5), 2) AS median_rent_per_m2
        FROM j GROUP BY ALL
    """).fetchall()
    g = sorted(tuple(_norm(x) for x in r) for r in got)
    e = sorted(tuple(_norm(x) for x in r) for r in expected)
    assert len(g) == len(e)
    for a, b in zip(g, e):
        assert a[:5] == b[:5] and abs(a[5] - b[5]) < 0.011


def test_points_on_the_date_line_and_at_the_poles_have_a_station(spark):
    from rentlens.operators import spatial

    where = "struct<lon:double,lat:double>"
    stations = spark.createDataFrame(
        [("1", "far", "l", "metro", (37.6, 55.7)), ("2", "west", "l", "metro", (-179.9, 10.0)), ("3", "south", "l", "metro", (0.0, -80.0))],
        f"id string, name string, line_name string, transport_type string, location {where}",
    )
    points = [("a", 10.0, 180.0), ("b", 10.0, -180.0), ("c", 10.0, 179.9), ("d", 90.0, 180.0), ("e", -90.0, -180.0)]
    for metric in ("ellipsoid", "sphere"):
        found = spatial.nearest_station(spark.createDataFrame(points, "k string, latitude double, longitude double"), stations, ["k"], metric)
        assert {r["k"]: r["station_name"] for r in found.collect()} == {"a": "west", "b": "west", "c": "west", "d": "far", "e": "south"}


def test_enriched_listings_by_hand(spark):
    from rentlens.operators import spatial

    listings = spark.createDataFrame(
        [("s", "1", 5, 1.0, 2.0, "scraped", 70), ("s", "2", 6, None, None, "scraped", 80), ("s", "3", 7, None, None, None, None)],
        "source string, external_id string, monthly_rent long, latitude double, longitude double, metro string, metro_distance_m int",
    )
    nearest = spark.createDataFrame(
        [("s", "1", "9", "near", "line", "mcd", 12)],
        "source string, external_id string, station_id string, station_name string, line_name string, transport_type string, distance_m int",
    )
    got = [tuple(r)[5:] for r in spatial.enrich_listings(listings, nearest).orderBy("external_id").collect()]
    assert got == [("near", "line", "mcd", 12), ("scraped", "unknown", "metro", 80), (None, "unknown", "metro", None)]
