"""Service monitoring from the call log and the prediction log.

Counts are exact per event; time windows are Spark's ``window`` over the
event time (epoch-aligned, UTC). Bucketed latency quantiles interpolate
linearly inside the bucket where the rank falls, from 0 in the first bucket,
and report the last finite edge when the rank is beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.config import BATCH_EDGES, LATENCY_EDGES_MS, NON_CALL_HANDLERS, RELOAD_HANDLER, RENT_EDGES

LABELS = ("status", "rooms", "model_version", "model_source")


def prediction_counts(log: DataFrame) -> DataFrame:
    """Rows per label combination, plus a total row (all labels NULL) that is 0 when empty."""
    per_label = log.groupBy(*LABELS).agg(F.count(F.lit(1)).alias("count"))
    total = log.agg(F.count(F.lit(1)).alias("count")).select(
        *[F.lit(None).cast("string").alias(c) for c in LABELS], "count"
    )
    return per_label.unionByName(total)


def rooms_share(log: DataFrame) -> DataFrame:
    """Count and share of all prediction rows per rooms label."""
    counts = log.groupBy("rooms").agg(F.count(F.lit(1)).alias("count"))
    total = log.count()
    return counts.select("rooms", "count", (F.col("count") / F.lit(total)).alias("share"))


def cumulative_counts(values: DataFrame, column: str, edges) -> DataFrame:
    """For each edge le, how many values are <= le; one row per edge, zeros included."""
    counts = values.agg(*[F.count_if(F.col(column) <= F.lit(e)).alias(f"le_{i}") for i, e in enumerate(edges)])
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(float(e)).alias("le"), F.col(f"le_{i}").cast("long").alias("count"))
            for i, e in enumerate(edges)
        ])).alias("b")
    )
    return stacked.select("b.le", "b.count")


def cumulative_histogram(log: DataFrame, edges=RENT_EDGES) -> DataFrame:
    """Cumulative distribution of published successful predictions."""
    values = log.filter((F.col("status") == "success") & F.col("predicted_rent_rub").isNotNull())
    return cumulative_counts(values, "predicted_rent_rub", edges)


def batch_size_histogram(calls: DataFrame, edges=BATCH_EDGES) -> DataFrame:
    return cumulative_counts(calls.filter(F.col("batch_size").isNotNull()), "batch_size", edges)


def bucket_quantile(counts: list[Column], total: Column, q: float, edges) -> Column:
    """Linear interpolation of quantile q from cumulative bucket counts."""
    rank = total * F.lit(q)
    result = F.lit(float(edges[-1]))
    # Walk the buckets from the last to the first so the first qualifying one wins.
    for i in range(len(edges) - 1, -1, -1):
        lo_edge = 0.0 if i == 0 else float(edges[i - 1])
        lo_count = F.lit(0) if i == 0 else counts[i - 1]
        width = F.lit(float(edges[i]) - lo_edge)
        value = F.lit(lo_edge) + width * (rank - lo_count) / (counts[i] - lo_count)
        result = F.when(counts[i] >= rank, value).otherwise(result)
    return result


def latency_stats(edges=LATENCY_EDGES_MS) -> dict[str, Column]:
    """Aggregates giving p50/p90/p99 of latency in ms over the rows of each group."""
    ms = F.col("latency_s") * 1000.0
    return {f"_c{i}": F.count_if(ms <= F.lit(float(e))) for i, e in enumerate(edges)} | {
        "_n": F.count(ms)
    }


def quantile_columns(edges=LATENCY_EDGES_MS) -> list[Column]:
    counts = [F.col(f"_c{i}") for i in range(len(edges))]
    total = F.col("_n")
    return [
        F.when(total > 0, bucket_quantile(counts, total, q, edges)).alias(name)
        for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms"))
    ]


def latency_quantiles(calls: DataFrame, edges=LATENCY_EDGES_MS) -> DataFrame:
    """p50, p90, p99 latency (ms) per minute with at least one latency value."""
    rows = calls.filter(F.col("latency_s").isNotNull())
    w = F.window("ts", "1 minute")
    agg = rows.groupBy(w.alias("w")).agg(*[v.alias(k) for k, v in latency_stats(edges).items()])
    return agg.select(F.col("w.start").alias("window_start"), *quantile_columns(edges))


def is_call() -> Column:
    return ~F.col("handler").isin(*NON_CALL_HANDLERS)


def request_rate(calls: DataFrame) -> DataFrame:
    """Calls per second per minute: per status and overall (status NULL)."""
    rows = calls.filter(is_call()).withColumn("window_start", F.window("ts", "1 minute").start)
    per_status = rows.groupBy("window_start", "http_status").agg((F.count(F.lit(1)) / 60.0).alias("rate"))
    overall = rows.groupBy("window_start").agg((F.count(F.lit(1)) / 60.0).alias("rate")).select(
        "window_start", F.lit(None).cast("int").alias("http_status"), "rate"
    )
    return per_status.unionByName(overall)


def mean_batch_size(calls: DataFrame) -> DataFrame:
    """Mean batch size per minute with any call, 1.0 when a minute has no batch calls."""
    return calls.groupBy(F.window("ts", "1 minute").start.alias("window_start")).agg(
        F.coalesce(F.avg("batch_size"), F.lit(1.0)).alias("mean_batch_size")
    )


def active_model(calls: DataFrame) -> DataFrame:
    """What each instance served last: its latest call (ties to the greatest call id).

    The latest time per instance is a hash aggregate; only the calls at that
    time are joined back and
    ranked, so the log is never sorted.
    """
    latest = calls.groupBy("instance").agg(F.max("ts").alias("_last_ts"))
    at_last = calls.join(
        latest,
        (calls["instance"] == latest["instance"]) & (calls["ts"] == latest["_last_ts"]),
        "left_semi",
    )
    last = F.max_by(
        F.struct("model_name", "model_version", "model_source", F.col("ts").alias("since")), "call_id"
    )
    return at_last.groupBy("instance").agg(last.alias("m")).select(
        "instance", "m.model_name", "m.model_version", "m.model_source", "m.since"
    )


def reload_counts(calls: DataFrame) -> DataFrame:
    """Requested reloads by outcome and in total (zeros when none)."""
    reloads = calls.filter(F.col("handler") == RELOAD_HANDLER)
    agg = reloads.agg(
        F.count_if(F.col("http_status") == 200).alias("success"),
        F.count_if(F.col("http_status") != 200).alias("error"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("outcome"), F.col(k).cast("long").alias("count"))
            for k in ("success", "error", "total")
        ])).alias("r")
    ).select("r.outcome", "r.count")


def inference_overview(log: DataFrame, calls: DataFrame) -> DataFrame:
    """Headline service figures in one row."""
    p = log.agg(
        F.count(F.lit(1)).alias("total_predictions"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.count_if(F.col("status") == "error").alias("errors"),
    ).first()
    c = calls.agg(
        F.count_if((F.col("handler") == RELOAD_HANDLER) & (F.col("http_status") == 200)).alias("ok"),
        F.count_if((F.col("handler") == RELOAD_HANDLER) & (F.col("http_status") != 200)).alias("failed"),
        F.count_distinct("instance").alias("instances"),
    ).first()
    versions = active_model(calls).agg(F.count_distinct("model_version")).first()[0]
    spark = log.sparkSession
    row = (p["total_predictions"], p["successes"], p["errors"], c["ok"], c["failed"], c["instances"], versions)
    return spark.createDataFrame(
        [tuple(int(x or 0) for x in row)],
        "total_predictions bigint, successes bigint, errors bigint, reloads_ok bigint, "
        "reloads_failed bigint, instances bigint, versions_serving bigint",
    )


def series_summary(series: DataFrame, time_col: str, value_cols: list[str]) -> DataFrame:
    """Sum, mean, max and latest non-null value of each bucketed series."""
    long_form = series.unpivot(time_col, value_cols, "series", "value").filter(F.col("value").isNotNull())
    return long_form.groupBy("series").agg(
        F.sum("value").cast("double").alias("total"),
        F.avg("value").cast("double").alias("mean"),
        F.max("value").cast("double").alias("max"),
        F.max_by("value", time_col).cast("double").alias("last"),
    )
