"""Market dashboard jobs over the price-snapshot history.

Each job reads ``price_snapshots`` from a data folder and returns one figure
or series. The ``*_SQL`` constants state the same results in plain SQL over a
view named ``price_snapshots``; the tests run them in DuckDB against the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.operators import comparables
from rentlens.operators import market as m
from rentlens.operators.ingest import scan_tables
from rentlens.operators.training_data import eligible_listings
from rentlens.plans.ingest import SCAN_TABLES_SQL
from rentlens.plans.training_data import ELIGIBLE_LISTINGS_SQL
from rentlens.session import read_table


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_snapshots")


def total_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.total_snapshots(snapshots(spark, data_dir))


def unique_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.unique_listings(snapshots(spark, data_dir).select("external_id"))


def median_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.median_rent(snapshots(spark, data_dir))


def average_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.average_rent(snapshots(spark, data_dir))


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.market_overview(snapshots(spark, data_dir))


def market_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.market_summary(snapshots(spark, data_dir))


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.hourly_volume(snapshots(spark, data_dir))


def hourly_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.hourly_active_listings(snapshots(spark, data_dir))


def hourly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.hourly_quartiles(snapshots(spark, data_dir))


def price_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.price_segments(snapshots(spark, data_dir))


def low_high_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.low_high_split(snapshots(spark, data_dir))


def high_rent_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.high_rent_frequencies(snapshots(spark, data_dir))


def approx_median_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.approx_median_rent(snapshots(spark, data_dir))


def approx_hourly_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.approx_hourly_quartiles(snapshots(spark, data_dir))


def approx_hourly_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.approx_hourly_active_listings(snapshots(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rent change between consecutive snapshots of each listing."""
    return m.price_changes(snapshots(spark, data_dir))


def listing_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: time on market, snapshots and price changes."""
    return m.listing_lifetimes(snapshots(spark, data_dir))


def series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.series_summary(m.hourly_volume(snapshots(spark, data_dir)))


def rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.rent_trend(snapshots(spark, data_dir), read_table(spark, data_dir, "listings"))


def daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: listings on the market, those that came and went, and the median rent."""
    return m.daily_supply(snapshots(spark, data_dir))


def comparable_listings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k nearest current offers with as many rooms for every located listing."""
    scanned = scan_tables(read_table(spark, data_dir, "listings"))
    return comparables.comparable_listings(scanned, eligible_listings(scanned), k)


DAILY_SUPPLY_SQL = """
WITH latest AS (
  SELECT source, external_id, CAST(collected_at AS DATE) AS day, monthly_rent
  FROM price_snapshots
  QUALIFY row_number() OVER (PARTITION BY source, external_id, CAST(collected_at AS DATE) ORDER BY collected_at DESC, monthly_rent DESC) = 1
), spans AS (
  SELECT source, external_id, min(day) AS first_day, max(day) AS last_day FROM latest GROUP BY ALL
), active AS (
  SELECT d.day, s.*
  FROM (SELECT DISTINCT day FROM latest) d JOIN spans s ON d.day BETWEEN s.first_day AND s.last_day
)
SELECT a.day, count(*) AS active,
       count(*) FILTER (a.day = a.first_day) AS appeared,
       count(*) FILTER (a.day = a.last_day) AS last_seen,
       CAST(round_even(quantile_cont(l.monthly_rent, 0.5), 0) AS BIGINT) AS median_rent
FROM active a ASOF JOIN latest l
  ON a.source = l.source AND a.external_id = l.external_id AND a.day >= l.day
GROUP BY a.day
"""

COMPARABLE_LISTINGS_SQL = f"""
WITH flats AS (
  SELECT * FROM ({SCAN_TABLES_SQL})
  WHERE rooms IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
), offers AS (
  SELECT f.* FROM flats f SEMI JOIN ({ELIGIBLE_LISTINGS_SQL}) e USING (source, external_id)
), pairs AS (
  SELECT f.source, f.external_id, o.source AS comp_source, o.external_id AS comp_external_id,
         2 * 6371000.0 * asin(sqrt(least(1.0, pow(sin((radians(o.latitude) - radians(f.latitude)) / 2), 2)
           + cos(radians(f.latitude)) * cos(radians(o.latitude)) * pow(sin((radians(o.longitude) - radians(f.longitude)) / 2), 2)))) AS distance_m,
         o.monthly_rent AS comp_rent,
         CASE WHEN o.area > 0 AND NOT isnan(o.area) THEN o.monthly_rent / o.area END AS comp_rent_m2
  FROM flats f JOIN offers o ON f.rooms = o.rooms AND (f.source <> o.source OR f.external_id <> o.external_id)
)
SELECT source, external_id,
       CAST(row_number() OVER (PARTITION BY source, external_id ORDER BY distance_m, comp_source, comp_external_id) AS INTEGER) AS rank,
       comp_source, comp_external_id, distance_m, comp_rent, comp_rent_m2
FROM pairs
QUALIFY rank <= 10
"""

RENT_TREND_SQL = """
WITH rooms AS (SELECT DISTINCT source, external_id, rooms FROM listings),
months AS (
  SELECT date_trunc('month', collected_at) AS m, rooms, count(*) AS snapshots,
         CAST(round_even(quantile_cont(monthly_rent, 0.5), 0) AS BIGINT) AS median_rent
  FROM price_snapshots LEFT JOIN rooms USING (source, external_id)
  GROUP BY ALL
)
SELECT strftime(a.m, '%Y-%m') AS month, a.rooms, a.snapshots, a.median_rent,
       b.median_rent AS previous_median, a.median_rent - b.median_rent AS change_rub,
       100.0 * (a.median_rent - b.median_rent) / nullif(b.median_rent, 0) AS change_pct
FROM months a LEFT JOIN months b ON b.m = a.m - INTERVAL 1 MONTH AND b.rooms IS NOT DISTINCT FROM a.rooms
"""

TOTAL_SNAPSHOTS_SQL = "SELECT count(*) AS total_snapshots FROM price_snapshots"

UNIQUE_LISTINGS_SQL = (
    "SELECT count(DISTINCT external_id) AS unique_listings FROM price_snapshots"
)

MEDIAN_RENT_SQL = """
SELECT CAST(round_even(quantile_cont(monthly_rent, 0.5), 0) AS BIGINT) AS median_rent
FROM price_snapshots
"""

AVERAGE_RENT_SQL = """
SELECT CAST(round_even(avg(monthly_rent), 0) AS BIGINT) AS avg_rent
FROM price_snapshots
"""

MARKET_OVERVIEW_SQL = """
SELECT count(*) AS total_snapshots,
       count(DISTINCT external_id) AS unique_listings,
       CAST(round_even(quantile_cont(monthly_rent, 0.5), 0) AS BIGINT) AS median_rent,
       CAST(round_even(avg(monthly_rent), 0) AS BIGINT) AS avg_rent
FROM price_snapshots
"""

MARKET_SUMMARY_SQL = """
SELECT count(*) AS snapshots,
       avg(monthly_rent)::DOUBLE AS avg_rent,
       quantile_cont(monthly_rent, 0.5)::DOUBLE AS median_rent
FROM price_snapshots
"""

HOURLY_VOLUME_SQL = """
SELECT date_trunc('hour', collected_at) AS time,
       count(*) AS total_snapshots,
       count(DISTINCT external_id) AS unique_listings
FROM price_snapshots
GROUP BY 1
ORDER BY 1
"""

HOURLY_ACTIVE_LISTINGS_SQL = """
SELECT date_trunc('hour', collected_at) AS hour,
       count(DISTINCT external_id) AS active_listings
FROM price_snapshots
GROUP BY 1
"""

HOURLY_QUARTILES_SQL = """
SELECT date_trunc('hour', collected_at) AS time,
       CAST(round_even(quantile_cont(monthly_rent, 0.25), 0) AS BIGINT) AS p25,
       CAST(round_even(quantile_cont(monthly_rent, 0.5), 0) AS BIGINT) AS median,
       CAST(round_even(quantile_cont(monthly_rent, 0.75), 0) AS BIGINT) AS p75
FROM price_snapshots
GROUP BY 1
ORDER BY 1
"""

PRICE_SEGMENTS_SQL = """
SELECT CASE
         WHEN monthly_rent < 45000 THEN '1. Эконом (до 45k ₽)'
         WHEN monthly_rent < 75000 THEN '2. Комфорт (45k-75k ₽)'
         WHEN monthly_rent < 120000 THEN '3. Бизнес (75k-120k ₽)'
         WHEN monthly_rent < 200000 THEN '4. Премиум (120k-200k ₽)'
         ELSE '5. Элитная (от 200k ₽)'
       END AS category,
       count(*) AS count
FROM price_snapshots
GROUP BY 1
ORDER BY 1
"""

LOW_HIGH_SPLIT_SQL = """
SELECT CASE WHEN monthly_rent < 50000 THEN 'low' ELSE 'high' END AS segment,
       count(*) AS count
FROM price_snapshots
GROUP BY 1
"""

HIGH_RENT_FREQUENCIES_SQL = """
SELECT monthly_rent, count(*) AS count
FROM price_snapshots
WHERE monthly_rent > 100000
GROUP BY 1
ORDER BY 1
LIMIT 50
"""

SERIES_SUMMARY_SQL = """
WITH hourly AS (
  SELECT date_trunc('hour', collected_at) AS time,
         count(*) AS total_snapshots,
         count(DISTINCT external_id) AS unique_listings
  FROM price_snapshots GROUP BY 1
), long AS (
  SELECT 'total_snapshots' AS series, time, total_snapshots AS value FROM hourly
  UNION ALL
  SELECT 'unique_listings', time, unique_listings FROM hourly
)
SELECT series,
       sum(value)::DOUBLE AS total,
       avg(value)::DOUBLE AS mean,
       max(value)::DOUBLE AS max,
       arg_max(value, time)::DOUBLE AS last
FROM long
GROUP BY series
"""

HOURLY_MARKET_SQL = """
SELECT date_trunc('hour', collected_at) AS time,
       count(*) AS total_snapshots,
       count(DISTINCT external_id) AS unique_listings,
       CAST(round_even(quantile_cont(monthly_rent, 0.25), 0) AS BIGINT) AS p25,
       CAST(round_even(quantile_cont(monthly_rent, 0.5), 0) AS BIGINT) AS median,
       CAST(round_even(quantile_cont(monthly_rent, 0.75), 0) AS BIGINT) AS p75
FROM price_snapshots
GROUP BY 1
"""

STREAM_MARKET_SQL = HOURLY_MARKET_SQL

PRICE_CHANGES_SQL = """
SELECT source, external_id, changed_at, old_rent, new_rent, new_rent - old_rent AS change
FROM (
  SELECT source, external_id, collected_at AS changed_at, monthly_rent AS new_rent,
         lag(monthly_rent) OVER (PARTITION BY source, external_id ORDER BY collected_at, monthly_rent) AS old_rent
  FROM price_snapshots
)
WHERE old_rent IS NOT NULL AND old_rent <> new_rent
"""

LISTING_LIFETIMES_SQL = f"""
WITH spans AS (
  SELECT source, external_id, min(collected_at) AS first_seen, max(collected_at) AS last_seen,
         count(*) AS snapshots
  FROM price_snapshots GROUP BY ALL
), changes AS (
  SELECT source, external_id, count(*) AS n FROM ({PRICE_CHANGES_SQL}) GROUP BY ALL
)
SELECT s.source, s.external_id, first_seen, last_seen,
       (epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000.0 AS days_on_market,
       snapshots, coalesce(n, 0) AS price_changes
FROM spans s LEFT JOIN changes c USING (source, external_id)
"""
