import pytest
from pyspark.sql import functions as F

from rentlens.operators import monitoring as mon
from rentlens.plans import monitoring as jobs
from tests.oracle import assert_same

CASES = [
    ("prediction_counts", jobs.PREDICTION_COUNTS_SQL),
    ("rooms_share", jobs.ROOMS_SHARE_SQL),
    ("cumulative_histogram", jobs.CUMULATIVE_HISTOGRAM_SQL),
    ("batch_size_histogram", jobs.BATCH_SIZE_HISTOGRAM_SQL),
    ("latency_quantiles", jobs.LATENCY_QUANTILES_SQL),
    ("request_rate", jobs.REQUEST_RATE_SQL),
    ("mean_batch_size", jobs.MEAN_BATCH_SIZE_SQL),
    ("active_model", jobs.ACTIVE_MODEL_SQL),
    ("reload_counts", jobs.RELOAD_COUNTS_SQL),
    ("inference_overview", jobs.INFERENCE_OVERVIEW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_monitoring_job_matches_sql(spark, request, which, name, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql, tol=1e-9)


def _calls(spark, latencies):
    rows = [(i, "2024-01-01 00:00:10", "s1", "/predict", 200, lat, None) for i, lat in enumerate(latencies)]
    return spark.createDataFrame(
        rows, "call_id long, ts string, instance string, handler string, http_status int, latency_s double, batch_size int"
    ).withColumn("ts", F.to_timestamp("ts"))


def test_latency_overflow_reports_last_edge(spark):
    r = mon.latency_quantiles(_calls(spark, [1.5, 2.0, 3.0])).first()
    assert (r.p50_ms, r.p90_ms, r.p99_ms) == (1000.0, 1000.0, 1000.0)


def test_latency_value_on_edge_is_inside(spark):
    # Two values of exactly 2 ms: every quantile is inside the first bucket.
    r = mon.latency_quantiles(_calls(spark, [0.002, 0.002])).first()
    assert r.p50_ms == pytest.approx(1.0) and r.p99_ms == pytest.approx(1.98)


def test_empty_log_total_is_zero(spark):
    empty = spark.createDataFrame([], "call_id long, ts timestamp, status string, rooms string, "
                                      "model_version string, model_source string, predicted_rent_rub long")
    rows = mon.prediction_counts(empty).collect()
    assert len(rows) == 1 and rows[0]["count"] == 0 and rows[0]["status"] is None
    hist = mon.cumulative_histogram(empty).collect()
    assert [r["count"] for r in hist] == [0] * 9
