"""Service dashboard jobs over the call log and the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.config import LATENCY_EDGES_MS
from rentlens.operators import monitoring as mon
from rentlens.session import read_table


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_log")


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.prediction_counts(prediction_log(spark, data_dir))


def rooms_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.rooms_share(prediction_log(spark, data_dir))


def cumulative_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.cumulative_histogram(prediction_log(spark, data_dir))


def batch_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.batch_size_histogram(call_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latency_quantiles(call_log(spark, data_dir))


def request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.request_rate(call_log(spark, data_dir))


def mean_batch_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.mean_batch_size(call_log(spark, data_dir))


def active_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.active_model(call_log(spark, data_dir))


def reload_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.reload_counts(call_log(spark, data_dir))


def inference_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.inference_overview(prediction_log(spark, data_dir), call_log(spark, data_dir))


PREDICTION_COUNTS_SQL = """
SELECT status, rooms, model_version, model_source, count(*) AS count
FROM prediction_log GROUP BY ALL
UNION ALL
SELECT NULL, NULL, NULL, NULL, count(*) FROM prediction_log
"""

ROOMS_SHARE_SQL = """
SELECT rooms, count(*) AS count, count(*) / (SELECT count(*) FROM prediction_log) AS share
FROM prediction_log GROUP BY rooms
"""

CUMULATIVE_HISTOGRAM_SQL = """
SELECT e.le::DOUBLE AS le,
       (SELECT count(*) FROM prediction_log
        WHERE status = 'success' AND predicted_rent_rub IS NOT NULL AND predicted_rent_rub <= e.le) AS count
FROM (VALUES (30000), (50000), (75000), (100000), (150000), (200000), (300000), (500000), (1000000)) e(le)
"""

BATCH_SIZE_HISTOGRAM_SQL = """
SELECT e.le::DOUBLE AS le,
       (SELECT count(*) FROM call_log WHERE batch_size IS NOT NULL AND batch_size <= e.le) AS count
FROM (VALUES (1), (5), (10), (25), (50), (100), (250), (500)) e(le)
"""


def _bucket_quantile_sql(q: float, edges=LATENCY_EDGES_MS) -> str:
    parts = []
    for i, edge in enumerate(edges):
        lo = 0 if i == 0 else edges[i - 1]
        c_lo = "0" if i == 0 else f"c{i - 1}"
        parts.append(
            f"WHEN c{i} >= n * {q} THEN {lo} + ({edge} - {lo}) * (n * {q} - {c_lo}) / (c{i} - {c_lo})"
        )
    return "CASE " + " ".join(parts) + f" ELSE {edges[-1]} END"


LATENCY_QUANTILES_SQL = (
    "WITH m AS (SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE latency_s * 1000 <= {e}) AS c{i}" for i, e in enumerate(LATENCY_EDGES_MS))
    + " FROM call_log WHERE latency_s IS NOT NULL GROUP BY 1) "
    + "SELECT window_start, "
    + ", ".join(f"CAST({_bucket_quantile_sql(q)} AS DOUBLE) AS {name}"
                for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")))
    + " FROM m"
)

REQUEST_RATE_SQL = """
WITH c AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, http_status
  FROM call_log WHERE handler NOT IN ('/metrics', '/health', '/livez', '/readyz')
)
SELECT window_start, http_status, count(*) / 60.0 AS rate FROM c GROUP BY 1, 2
UNION ALL
SELECT window_start, NULL, count(*) / 60.0 FROM c GROUP BY 1
"""

MEAN_BATCH_SIZE_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, ts) AS window_start,
       coalesce(avg(batch_size), 1.0)::DOUBLE AS mean_batch_size
FROM call_log GROUP BY 1
"""

ACTIVE_MODEL_SQL = """
SELECT instance, w.model_name AS model_name, w.model_version AS model_version,
       w.model_source AS model_source, w.ts AS since
FROM (
  SELECT instance, arg_max(struct_pack(model_name, model_version, model_source, ts), struct_pack(ts, call_id)) AS w
  FROM call_log GROUP BY instance
)
"""

RELOAD_COUNTS_SQL = """
SELECT 'success' AS outcome, count(*) FILTER (WHERE http_status = 200) AS count
FROM call_log WHERE handler = '/model/reload'
UNION ALL
SELECT 'error', count(*) FILTER (WHERE http_status <> 200) FROM call_log WHERE handler = '/model/reload'
UNION ALL
SELECT 'total', count(*) FROM call_log WHERE handler = '/model/reload'
"""

INFERENCE_OVERVIEW_SQL = f"""
SELECT (SELECT count(*) FROM prediction_log) AS total_predictions,
       (SELECT count(*) FROM prediction_log WHERE status = 'success') AS successes,
       (SELECT count(*) FROM prediction_log WHERE status = 'error') AS errors,
       (SELECT count(*) FROM call_log WHERE handler = '/model/reload' AND http_status = 200) AS reloads_ok,
       (SELECT count(*) FROM call_log WHERE handler = '/model/reload' AND http_status <> 200) AS reloads_failed,
       (SELECT count(DISTINCT instance) FROM call_log) AS instances,
       (SELECT count(DISTINCT model_version) FROM ({ACTIVE_MODEL_SQL})) AS versions_serving
"""
