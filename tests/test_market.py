import math

import pytest
from pyspark.sql import functions as F

from rentlens.operators import comparables
from rentlens.operators import market as m
from rentlens.plans import market as jobs
from tests.oracle import assert_same

CASES = [
    ("total_snapshots", jobs.TOTAL_SNAPSHOTS_SQL, False),
    ("unique_listings", jobs.UNIQUE_LISTINGS_SQL, False),
    ("median_rent", jobs.MEDIAN_RENT_SQL, False),
    ("average_rent", jobs.AVERAGE_RENT_SQL, False),
    ("market_overview", jobs.MARKET_OVERVIEW_SQL, False),
    ("market_summary", jobs.MARKET_SUMMARY_SQL, False),
    ("hourly_volume", jobs.HOURLY_VOLUME_SQL, True),
    ("hourly_active_listings", jobs.HOURLY_ACTIVE_LISTINGS_SQL, False),
    ("hourly_quartiles", jobs.HOURLY_QUARTILES_SQL, True),
    ("price_segments", jobs.PRICE_SEGMENTS_SQL, True),
    ("low_high_split", jobs.LOW_HIGH_SPLIT_SQL, False),
    ("high_rent_frequencies", jobs.HIGH_RENT_FREQUENCIES_SQL, True),
    ("series_summary", jobs.SERIES_SUMMARY_SQL, False),
    ("price_changes", jobs.PRICE_CHANGES_SQL, False),
    ("listing_lifetimes", jobs.LISTING_LIFETIMES_SQL, False),
    ("rent_trend", jobs.RENT_TREND_SQL, False),
    ("daily_supply", jobs.DAILY_SUPPLY_SQL, False),
    ("comparable_listings", jobs.COMPARABLE_LISTINGS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_market_job_matches_sql(spark, sf_mid, name, sql, ordered):
    assert_same(getattr(jobs, name)(spark, sf_mid), sf_mid, sql, ordered=ordered)


@pytest.mark.parametrize("name,sql,ordered", CASES)
def test_market_job_on_odd_rows(spark, odd_dir, name, sql, ordered):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, sql, ordered=ordered)


def _rows(spark, rents):
    return spark.createDataFrame(
        [("feed_a", str(i), r, "2024-01-01 10:00:00") for i, r in enumerate(rents)],
        "source string, external_id string, monthly_rent long, collected_at string",
    ).withColumn("collected_at", F.to_timestamp("collected_at"))


def test_band_edges(spark):
    df = _rows(spark, [44_999, 45_000, 200_000])
    got = {r["category"][:1]: r["count"] for r in m.price_segments(df).collect()}
    assert got == {"1": 1, "2": 1, "5": 1}


def test_median_rounds_half_to_even(spark):
    assert m.median_rent(_rows(spark, [1, 2])).first()[0] == 2  # 1.5 -> 2
    assert m.median_rent(_rows(spark, [2, 3])).first()[0] == 2  # 2.5 -> 2


def _rank_ok(values, v, q, err):
    n = len(values)
    below = sum(1 for x in values if x < v)
    above = sum(1 for x in values if x > v)
    return below <= q * n + err * n and above <= (1 - q) * n + err * n


def test_approx_median_rank_error(spark, sf_mid):
    rents = [r[0] for r in jobs.snapshots(spark, sf_mid).select("monthly_rent").collect()]
    v = jobs.approx_median_rent(spark, sf_mid).first()[0]
    assert _rank_ok(rents, v, 0.5, 0.001)


def test_approx_hourly_quartiles_rank_error(spark, sf_mid):
    snaps = jobs.snapshots(spark, sf_mid)
    by_hour = {}
    for r in snaps.select(m.clock_hour().alias("h"), "monthly_rent").collect():
        by_hour.setdefault(r["h"], []).append(r["monthly_rent"])
    got = jobs.approx_hourly_quartiles(spark, sf_mid).collect()
    assert {r["time"] for r in got} == set(by_hour)
    for r in got:
        vals = by_hour[r["time"]]
        assert r["p25"] <= r["median"] <= r["p75"]
        for q, v in ((0.25, r["p25"]), (0.5, r["median"]), (0.75, r["p75"])):
            assert _rank_ok(vals, v, q, 0.01)


def test_approx_hourly_active_listings_error(spark, sf_mid):
    exact = {r["hour"]: r["active_listings"] for r in jobs.hourly_active_listings(spark, sf_mid).collect()}
    approx = {r["hour"]: r["active_listings"] for r in jobs.approx_hourly_active_listings(spark, sf_mid).collect()}
    assert set(exact) == set(approx)
    for h, n in exact.items():
        if n < 100:
            assert approx[h] == n
        else:
            assert abs(approx[h] - n) <= 0.06 * n


def test_empty_history(spark):
    empty = _rows(spark, []).limit(0)
    assert m.total_snapshots(empty).first()[0] == 0
    assert m.median_rent(empty).first()[0] is None
    assert m.hourly_volume(empty).count() == 0


def test_price_changes_across_bucket_edges(spark):
    from datetime import datetime

    rows = [("feed_a", "1", r, datetime(2024, 1, 1, h, 59 if h % 2 else 0)) for h, r in
            enumerate([100, 100, 120, 120, 90, 95])]
    df = spark.createDataFrame(rows, "source string, external_id string, monthly_rent long, collected_at timestamp")
    got = [(r.old_rent, r.new_rent) for r in m.price_changes(df, bucket_seconds=3600).orderBy("changed_at").collect()]
    assert got == [(100, 120), (120, 90), (90, 95)]


def test_overview_and_hours_of_odd_rows(spark):
    """Rows without a time, an id or a rent count as snapshots; an empty history gives zeros and nulls."""
    columns = "external_id string, monthly_rent long, collected_at timestamp"
    rows = spark.createDataFrame([("a", 10, None), ("a", None, None), (None, 30, None)], columns)
    assert tuple(m.market_overview(rows).first()) == (3, 1, 20, 20)
    assert tuple(m.hourly_market(rows).first()) == (None, 3, 1, 15, 20, 25)
    assert tuple(m.market_overview(rows.limit(0)).first()) == (0, 0, None, None)
    assert m.hourly_market(rows.limit(0)).isEmpty()


def test_rent_trend_does_not_bridge_a_missing_month(spark):
    snaps = spark.createDataFrame(
        [("a", "1", 100, "2023-12-31 23:59:59"), ("a", "1", 130, "2024-01-01 00:00:00"), ("a", "1", 170, "2024-03-01 10:00:00"), ("b", "1", 9, "2024-01-05 10:00:00")],
        "source string, external_id string, monthly_rent long, t string",
    ).withColumn("collected_at", F.to_timestamp("t"))
    listings = spark.createDataFrame([("a", "1", 2)], "source string, external_id string, rooms int")
    got = sorted(map(tuple, m.rent_trend(snaps, listings).collect()), key=str)
    assert got == [
        ("2023-12", 2, 1, 100, None, None, None), ("2024-01", 2, 1, 130, 100, 30, 30.0),
        ("2024-01", None, 1, 9, None, None, None), ("2024-03", 2, 1, 170, None, None, None),
    ]


def test_comparables_at_poles_date_line_and_crowded_points(spark):
    """Every flat gets its nearest others, wherever it is and however many share a point."""
    places = [(90.0, 0.0), (89.9, 180.0), (0.0, 180.0), (0.0, -180.0), (0.0, -179.9), (-90.0, 5.0), (55.7, 37.6), (55.7, 37.60001)] + [(55.75, 37.6)] * 30
    rows = [("a", f"{i:02}", 2, lat, lon, 100 + i, 0.0 if i % 2 else 10.0) for i, (lat, lon) in enumerate(places)]
    odd = [("a", "x", None, 1.0, 1.0, 1, 1.0), ("a", "y", 2, float("nan"), 1.0, 1, 1.0), ("a", "z", 3, 1.0, 1.0, 1, None)]
    flats = spark.createDataFrame(rows + odd, "source string, external_id string, rooms int, latitude double, longitude double, monthly_rent long, area double")
    found = {}
    for r in comparables.comparable_listings(flats, flats, k=3).orderBy("external_id", "rank").collect():
        found.setdefault(r["external_id"], []).append(r)
    assert found.keys() == {r[1] for r in rows}

    def apart(a, b):
        p, q = math.radians(a[3]), math.radians(b[3])
        h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[4] - a[4]) / 2) ** 2
        return 2 * 6_371_000 * math.asin(math.sqrt(min(h, 1.0)))

    for row in rows:
        want = sorted(apart(row, other) for other in rows if other is not row)[:3]
        assert [r["distance_m"] for r in found[row[1]]] == pytest.approx(want, abs=1e-3)
    assert [r["comp_external_id"] for r in found["08"]] == ["09", "10", "11"] and [r["comp_external_id"] for r in found["37"]] == ["08", "09", "10"]
    assert [r["comp_rent_m2"] for r in found["08"]] == [None, 11.0, None]
    assert comparables.comparable_listings(flats.limit(0), flats).isEmpty()


def test_daily_supply_fills_days_without_snapshots_of_a_listing(spark):
    rows = [("a", "1", 10, "2024-01-01 23:59:59"), ("a", "1", 30, "2024-01-04 00:00:00"), ("a", "1", 20, "2024-01-04 00:00:00"), ("a", "2", 21, "2024-01-02 10:00:00"), ("b", "1", 5, "2024-01-06 10:00:00")]
    snaps = spark.createDataFrame(rows * 2, "source string, external_id string, monthly_rent long, t string").withColumn("collected_at", F.to_timestamp("t"))
    got = [(str(r[0]), *r[1:]) for r in m.daily_supply(snaps).orderBy("day").collect()]
    assert got == [("2024-01-01", 1, 1, 0, 10), ("2024-01-02", 2, 1, 1, 16), ("2024-01-04", 1, 0, 1, 30), ("2024-01-06", 1, 1, 1, 5)]
    assert m.daily_supply(snaps.limit(0)).isEmpty()
