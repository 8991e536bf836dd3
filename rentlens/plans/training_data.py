"""Jobs that build and profile the training data from listings and stations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import features as feat
from rentlens.operators import ingest as ing
from rentlens.operators import spatial
from rentlens.operators import training_data as td
from rentlens.config import MAX_AGE_DAYS
from rentlens.session import read_table


def scanned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ing.scan_tables(read_table(spark, data_dir, "listings"))


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metro_stations")


def training_rows(
    spark: SparkSession, data_dir: str, as_of: datetime = td.DEFAULT_AS_OF, max_age_days: int = MAX_AGE_DAYS,
    limit: int = 0, known_then: bool = False,
) -> DataFrame:
    """The training set, computed from the tables as they are now.

    ``limit`` keeps that many of the newest rows, and ``known_then`` leaves out listings
    that first appeared at ``as_of`` or later. Fails when no listing qualifies.
    """
    listings = scanned(spark, data_dir)
    if known_then:
        listings = listings.filter(F.col("first_seen_at") < F.lit(as_of))
    td.require_rows(td.eligible_listings(listings, as_of, max_age_days), "training set")
    return td.training_set(listings, stations(spark, data_dir), as_of, max_age_days, limit, ordered=False)


def nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    located = scanned(spark, data_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return spatial.nearest_station_for_listings(located, stations(spark, data_dir))


def enrich_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = scanned(spark, data_dir)
    located = rows.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    nearest = spatial.nearest_station_for_listings(located, stations(spark, data_dir))
    return spatial.enrich_listings(rows, nearest)


def center_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.center_distance(scanned(spark, data_dir))


def eligible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return td.eligible_listings(scanned(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training set, newest first."""
    return td.order_newest_first(training_rows(spark, data_dir))


def drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.drop_outliers(training_rows(spark, data_dir))


def repair_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.repair_floors(training_rows(spark, data_dir))


def impute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.impute_features(training_rows(spark, data_dir))


def layout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.layout_features(training_rows(spark, data_dir))


def distance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.distance_features(training_rows(spark, data_dir))


def description_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.description_features(training_rows(spark, data_dir))


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.feature_matrix(training_rows(spark, data_dir))


def earliest_run_features(spark: SparkSession, data_dir: str) -> list[str]:
    """Feature list of the earliest training run."""
    runs = read_table(spark, data_dir, "model_runs")
    row = runs.orderBy("finished_at", "run_id").select("features").first()
    return list(row["features"]) if row and row["features"] is not None else []


def align_features(spark: SparkSession, data_dir: str, features: list[str] | None = None) -> DataFrame:
    """The feature matrix in a saved model's column order (default: the earliest run's)."""
    if features is None:
        features = earliest_run_features(spark, data_dir)
    matrix = feat.feature_matrix(training_rows(spark, data_dir))
    return feat.align_features(matrix, features, key_names=["key_source", "key_id"])


def station_rent_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median rent per square metre per nearest station and month, over the price history."""
    from rentlens.operators import market as mkt

    rows = scanned(spark, data_dir)
    located = rows.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    nearest = spatial.nearest_station_for_listings(located, stations(spark, data_dir))
    areas = rows.select("source", "external_id", "area").dropDuplicates(["source", "external_id"])
    dims = nearest.join(areas, ["source", "external_id"])
    return mkt.station_rent_index(read_table(spark, data_dir, "price_snapshots"), dims)


def training_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    return td.training_readiness(read_table(spark, data_dir, "listings"))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return td.null_profile(training_rows(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return td.numeric_profile(training_rows(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each ingest and cleaning stage, with the share cleaning keeps."""
    raw = read_table(spark, data_dir, "raw_ads")
    classified = ing.reject_incomplete(raw)
    feed = classified.agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col(ing.REASON).isNull()).alias("accepted"),
    ).first()
    training = training_rows(spark, data_dir).persist()
    clean = training.agg(
        F.count(F.lit(1)).alias("clean_input"),
        F.count_if(feat.outlier_filter(training)).alias("clean_kept"),
    ).first()
    training.unpersist()
    fetched, accepted = feed["fetched"], feed["accepted"]
    clean_input, kept = clean["clean_input"], clean["clean_kept"]
    share = kept / clean_input if clean_input else None
    rows = [
        ("fetched", fetched, None),
        ("accepted", accepted, None),
        ("rejected", fetched - accepted, None),
        ("upserted", accepted, None),
        ("snapshotted", accepted, None),
        ("clean_input", clean_input, None),
        ("clean_kept", kept, share),
        ("clean_dropped", clean_input - kept, None),
    ]
    return spark.createDataFrame(rows, "stage string, rows bigint, share double")


ELIGIBLE_LISTINGS_SQL = """
SELECT source, external_id, url, monthly_rent, rooms, area, floor, floors_total, address,
       CASE WHEN location IS NOT NULL THEN location.lat ELSE latitude END AS latitude,
       CASE WHEN location IS NOT NULL THEN location.lon ELSE longitude END AS longitude,
       metro, metro_distance_m, seller_type, description, published_at, first_seen_at, last_seen_at
FROM listings
WHERE monthly_rent > 0
  AND (CASE WHEN location IS NOT NULL THEN location.lat ELSE latitude END) IS NOT NULL
  AND (CASE WHEN location IS NOT NULL THEN location.lon ELSE longitude END) IS NOT NULL
  AND last_seen_at >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 90 DAY
"""

TRAINING_READINESS_SQL = """
SELECT count(*) AS valid_samples, count(*) >= 500 AS ready
FROM listings
WHERE monthly_rent > 0
  AND (location IS NOT NULL OR (latitude IS NOT NULL AND longitude IS NOT NULL))
"""

_ELIGIBLE_CTE = f"WITH e AS ({ELIGIBLE_LISTINGS_SQL})"

REPAIR_FLOORS_SQL = _ELIGIBLE_CTE + """
SELECT source, external_id, coalesce(floor, 1) AS floor,
       greatest(coalesce(floors_total, 1), coalesce(floor, 1)) AS floors_total
FROM e
"""

LAYOUT_FEATURES_SQL = _ELIGIBLE_CTE + """,
r AS (
  SELECT source, external_id, coalesce(floor, 1) AS f,
         greatest(coalesce(floors_total, 1), coalesce(floor, 1)) AS t,
         least(greatest(coalesce(rooms, 1), 0), 10) AS rm,
         coalesce(CASE WHEN isnan(area) THEN NULL ELSE area END, 45.0) AS a
  FROM e
)
SELECT source, external_id,
       f::DOUBLE / greatest(t, 1) AS floor_ratio,
       CAST(f = 1 AS INTEGER) AS is_first_floor,
       CAST(f = t AND t > 1 AS INTEGER) AS is_last_floor,
       a / greatest(rm, 1) AS area_per_room
FROM r
"""

DESCRIPTION_FEATURES_SQL = _ELIGIBLE_CTE + """
SELECT source, external_id,
       CAST(description IS NOT NULL AS INTEGER) AS has_description,
       CAST(coalesce(length(description), 0) AS INTEGER) AS description_len
FROM e
"""
