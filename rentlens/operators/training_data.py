"""The training set and its data-quality profiles.

The training set is the eligible listings, enriched with the nearest station
and the distance to the centre. Eligibility is a filter on the listings scan,
so Spark pushes it into the Parquet reader; the enrichment is the grid join
of ``spatial`` plus one left equi-join on the listing key.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.config import MAX_AGE_DAYS, MIN_TRAINING_ROWS
from rentlens.operators import ingest as ing
from rentlens.operators import spatial

DEFAULT_AS_OF = datetime(2024, 4, 1, tzinfo=timezone.utc)

TRAINING_COLUMNS = (
    "source", "external_id", "monthly_rent", "rooms", "area", "floor", "floors_total", "address",
    "latitude", "longitude", "metro", "metro_line", "transport_type", "metro_distance_m",
    "distance_to_center_m", "seller_type", "description", "published_at", "first_seen_at",
    "last_seen_at",
)
PROFILE_COLUMNS = (
    "monthly_rent", "area", "rooms", "floor", "floors_total", "metro_distance_m", "distance_to_center_m",
)


def eligible_listings(scanned: DataFrame, as_of: datetime = DEFAULT_AS_OF, max_age_days: int = MAX_AGE_DAYS) -> DataFrame:
    """Listings with a positive rent and both coordinates, seen within ``max_age_days``.

    ``max_age_days`` <= 0 turns the age test off; the bound is inclusive.
    """
    cond = (
        (F.col("monthly_rent") > 0)
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    )
    if max_age_days > 0:
        cutoff = F.lit(as_of).cast("timestamp") - F.make_dt_interval(days=F.lit(max_age_days))
        cond = cond & (F.col("last_seen_at") >= cutoff)
    return scanned.filter(cond)


def with_location_features(listings: DataFrame, stations: DataFrame) -> DataFrame:
    """Listings with their nearest station and centre distance, where they have a location."""
    located = listings.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return spatial.with_center_distance(spatial.with_station(listings, spatial.nearest_station_for_listings(located, stations)))


def training_set(
    scanned: DataFrame,
    stations: DataFrame,
    as_of: datetime = DEFAULT_AS_OF,
    max_age_days: int = MAX_AGE_DAYS,
    limit: int = 0,
    ordered: bool = True,
) -> DataFrame:
    """Eligible listings with nearest station and centre distance, newest first.

    With ``limit`` > 0 only the first ``limit`` rows in that order are kept
    (Spark plans this as a top-k, not a full sort).
    """
    eligible = eligible_listings(scanned, as_of, max_age_days)
    rows = with_location_features(eligible, stations).select(*TRAINING_COLUMNS)
    if limit and limit > 0:
        return order_newest_first(rows).limit(limit)
    return order_newest_first(rows) if ordered else rows


def order_newest_first(rows: DataFrame) -> DataFrame:
    """Published time descending (NULLs last), then first seen descending, then key."""
    return rows.orderBy(
        F.col("published_at").desc_nulls_last(),
        F.col("first_seen_at").desc(),
        F.col("source"),
        F.col("external_id"),
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    if df.isEmpty():
        raise ValueError(f"no rows qualify for the {what}")
    return df


def training_readiness(listings: DataFrame, minimum: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Located listings with a positive rent, and whether there are enough to retrain."""
    usable = (F.col("monthly_rent") > 0) & ing.listing_point(listings).isNotNull()
    return listings.agg(F.count_if(usable).alias("valid_samples")).select(
        F.col("valid_samples").cast("long").alias("valid_samples"),
        (F.col("valid_samples") >= F.lit(minimum)).alias("ready"),
    )


def null_profile(training: DataFrame) -> DataFrame:
    """Missing values per column (NULL, or NaN for doubles); columns without any are absent."""
    dtypes = dict(training.dtypes)

    def missing(name: str):
        c = F.col(name)
        if dtypes[name] in ("double", "float"):
            return F.count_if(c.isNull() | F.isnan(c))
        return F.count_if(c.isNull())

    counts = training.agg(*[missing(c).cast("long").alias(c) for c in training.columns])
    return (
        counts.unpivot([], list(training.columns), "column_name", "null_count")
        .filter(F.col("null_count") > 0)
    )


def numeric_profile(training: DataFrame, columns=PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per numeric column."""
    values = training.select(
        *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns]
    )
    long_form = values.unpivot([], list(columns), "column_name", "v")
    q = F.percentile("v", [0.25, 0.5, 0.75])
    return long_form.groupBy("column_name").agg(
        F.count("v").cast("long").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        q[0].alias("p25"),
        q[1].alias("p50"),
        q[2].alias("p75"),
        F.max("v").alias("max"),
    )
