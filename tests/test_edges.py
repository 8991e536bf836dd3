"""Hand-made edge cases for spatial, eligibility, outlier and readiness rules."""

from datetime import datetime, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentlens.operators import features as feat
from rentlens.operators import spatial
from rentlens.operators import training_data as td
from tests.geodesy import haversine, vincenty

STATION_SCHEMA = ("id string, name string, line_id string, line_name string, line_color string, "
                  "transport_type string, location struct<lon:double,lat:double>")


def _stations(spark, rows):
    return spark.createDataFrame(
        [(i, n, "1", "L", "#000", t, {"lon": lon, "lat": lat}) for i, n, t, lat, lon in rows], STATION_SCHEMA
    )


def _points(spark, rows):
    return spark.createDataFrame(rows, "source string, external_id string, latitude double, longitude double")


def test_nearest_station_edges(spark):
    stations = _stations(spark, [
        ("2.1", "Twin B", "metro", 55.75, 37.60),
        ("1.9", "Twin A", "mcc", 55.75, 37.60),     # same point: smallest id wins
        ("3.1", "Far", "mcd", 55.90, 37.90),
        ("9.9", "Impossible", "metro", 55.57, 2.0),  # far-off station
    ])
    points = _points(spark, [
        ("a", "on_station", 55.75, 37.60),
        ("a", "near_far", 55.89, 37.91),
        ("a", "no_lat", None, 37.6),
        ("a", "far_away", 0.0, 0.0),                 # only the global level reaches it
    ])
    got = {r.external_id: r for r in spatial.nearest_station_for_listings(points, stations).collect()}
    assert set(got) == {"on_station", "near_far", "far_away"}
    assert got["on_station"].station_id == "1.9" and got["on_station"].distance_m == 0
    assert got["near_far"].station_id == "3.1"
    assert got["far_away"].station_id == "9.9"
    exact = vincenty(0.0, 0.0, 55.57, 2.0)
    assert abs(got["far_away"].distance_m - np.round(exact)) <= 1


def test_no_stations_no_rows(spark):
    empty = _stations(spark, []).limit(0)
    points = _points(spark, [("a", "1", 55.75, 37.6)])
    assert spatial.nearest_station_for_listings(points, empty).count() == 0


def test_request_station_overwrites_and_keeps(spark):
    stations = _stations(spark, [("5.1", "Near", "metro", 55.805564, 37.515245), ("5.2", "Other", "mcc", 55.70, 37.70)])
    items = spark.createDataFrame(
        [(1, 0, "Выхино", 5000.0, "x", "metro", 55.805, 37.515, None),
         (1, 1, "Кept", 10.0, "y", "mcd", None, 37.5, 1234.5)],
        "batch_id long, position int, metro string, metro_distance_m double, metro_line string, "
        "transport_type string, latitude double, longitude double, distance_to_center_m double",
    )
    out = {r.position: r for r in spatial.resolve_request_station(items, stations).collect()}
    assert out[0].metro == "Near" and out[0].metro_line == "L" and out[0].transport_type == "metro"
    assert out[0].metro_distance_m == round(float(haversine(55.805, 37.515, 55.805564, 37.515245)))
    assert (out[1].metro, out[1].metro_distance_m, out[1].transport_type) == ("Кept", 10.0, "mcd")
    filled = {r.position: r for r in spatial.fill_center_distance(items).collect()}
    assert filled[0].distance_to_center_m == pytest.approx(8718.7, abs=0.05)
    assert filled[1].distance_to_center_m == 1234.5


def _listing_rows(spark, rows):
    return spark.createDataFrame(rows, "source string, external_id string, monthly_rent long, area double, "
                                       "rooms int, latitude double, longitude double, last_seen_at timestamp")


def test_eligibility_bounds(spark):
    as_of = datetime(2024, 4, 1, tzinfo=timezone.utc)
    rows = _listing_rows(spark, [
        ("a", "edge", 1, 40.0, 1, 55.7, 37.6, datetime(2024, 1, 2)),      # exactly 90 days: kept
        ("a", "old", 1, 40.0, 1, 55.7, 37.6, datetime(2024, 1, 1, 23)),   # just older: dropped
        ("a", "zero", 0, 40.0, 1, 55.7, 37.6, datetime(2024, 3, 1)),
        ("a", "nolon", 5, 40.0, 1, 55.7, None, datetime(2024, 3, 1)),
    ])
    assert {r.external_id for r in td.eligible_listings(rows, as_of, 90).collect()} == {"edge"}
    assert {r.external_id for r in td.eligible_listings(rows, as_of, 0).collect()} == {"edge", "old"}


def test_outlier_bounds(spark):
    rows = _listing_rows(spark, [
        ("a", "lo", 15_000, 10.0, 0, 55.0, 36.8, None),
        ("a", "hi", 1_500_000, 400.0, 6, 56.5, 38.5, None),
        ("a", "rent_low", 14_999, 40.0, 1, 55.7, 37.6, None),
        ("a", "area_nan", 50_000, float("nan"), 1, 55.7, 37.6, None),
        ("a", "rooms_7", 50_000, 40.0, 7, 55.7, 37.6, None),
        ("a", "rooms_null", 50_000, 40.0, None, 55.7, 37.6, None),
    ])
    kept = {r.external_id for r in rows.filter(feat.outlier_filter(rows)).collect()}
    assert kept == {"lo", "hi"}


def test_floor_and_layout_rules(spark):
    df = spark.createDataFrame(
        [("a", "1", 12, 9, 2, 50.0, None), ("a", "2", 1, 1, 0, 30.0, ""), ("a", "3", None, None, None, None, "🏠 x")],
        "source string, external_id string, floor int, floors_total int, rooms int, area double, description string",
    )
    rep = {r.external_id: (r.floor, r.floors_total) for r in feat.repair_floors(df).collect()}
    assert rep == {"1": (12, 12), "2": (1, 1), "3": (1, 1)}
    lay = {r.external_id: r for r in feat.layout_features(df).collect()}
    assert lay["2"].is_first_floor == 1 and lay["2"].is_last_floor == 0
    assert lay["2"].area_per_room == 30.0 and lay["3"].area_per_room == 45.0
    desc = {r.external_id: (r.has_description, r.description_len) for r in feat.description_features(df).collect()}
    assert desc == {"1": (0, 0), "2": (1, 0), "3": (1, 3)}


@pytest.mark.parametrize("n,ready", [(499, False), (500, True)])
def test_readiness_threshold(spark, n, ready):
    rows = spark.range(n).select(
        F.lit(50_000).cast("long").alias("monthly_rent"),
        F.struct(F.lit(37.6).alias("lon"), F.lit(55.7).alias("lat")).alias("location"),
    )
    r = td.training_readiness(rows).first()
    assert (r.valid_samples, r.ready) == (n, ready)
