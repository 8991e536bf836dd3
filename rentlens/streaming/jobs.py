"""Structured Streaming versions of ingest, market, monitoring and scoring.

Every stream writes through ``foreachBatch`` into folders keyed by the
micro-batch id, overwriting only its own folder. A batch replayed after a
failure therefore replaces its earlier output instead of adding to it, and the
checkpoint folder lets a restarted query resume after the last committed
batch. Monitoring windows run in update mode under a watermark, so state for
closed windows is dropped; market hours stay open, because snapshots can land
months late, and their state is kept as counts that add up. Sinks keep the
latest version of every window.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.config import LATENCY_EDGES_MS, TrainingParams
from rentlens.operators import ingest as ing
from rentlens.operators import market as mkt
from rentlens.operators import monitoring as mon
from rentlens.operators import scoring as sc
from rentlens.operators import spatial
from rentlens.schemas import LISTING_COLUMNS, SNAPSHOT_COLUMNS
from rentlens.session import new_run_dir, table_pattern, use_utc
from rentlens.sources.feed import feed_stream_source
from rentlens.sources.tables import VersionedTable, batch_version, read_if_present

log = logging.getLogger(__name__)

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("monthly_rent", T.LongType()),
    T.StructField("collected_at", T.TimestampType()),
])


@dataclass
class StreamRun:
    """Where a stream keeps its progress and its output."""

    checkpoint: str
    output: str

    @classmethod
    def fresh(cls, spark: SparkSession, name: str) -> "StreamRun":
        root = new_run_dir(spark, f"streams/{name}")
        return cls(f"{root}/checkpoint", f"{root}/output")


def table_stream(spark: SparkSession, folder: str, file_glob: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files matching ``file_glob`` in ``folder`` as a stream; a batch takes all that have landed, or so many."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    return (reader.option("maxFilesPerTrigger", files_per_batch) if files_per_batch else reader).parquet(folder)


# Folder key of a micro-batch's output (kept apart from data columns named batch_id).
EPOCH = "epoch"


def _write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{output}/{EPOCH}={batch_id}")


def _run(query_df: DataFrame, run: StreamRun, sink, output_mode: str, available_now: bool = True):
    writer = query_df.writeStream.outputMode(output_mode).option("checkpointLocation", run.checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))
    return query


def latest_per_key(spark: SparkSession, output: str, keys: list[str]) -> DataFrame:
    """The newest version of every key across the batch folders of an update-mode sink."""
    written = spark.read.parquet(output)
    value_cols = [c for c in written.columns if c not in keys and c != EPOCH]
    latest = written.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), EPOCH).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in value_cols])


# ---------------------------------------------------------------- market


class MarketSink:
    """Keeps the state of every hourly window and brings the hours of each micro-batch up to date.

    Late rows can trail the newest ones by months, so no window is ever closed. The state
    of an hour is how often each rent occurred and which listings were seen; a batch adds
    its own counts and reads the state of its hours back, never the snapshots. State lies
    in month folders, and each batch overwrites only its own part of it, so a replayed
    batch counts once.
    """

    def __init__(self, spark: SparkSession, run: StreamRun):
        self.spark = spark
        self.state = f"{run.output}_state"
        self.output = run.output

    def _add(self, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Store a batch's part of the state; returns the state of all batches up to this one."""
        path = f"{self.state}/{name}"
        keyed = rows.withColumns({"month": F.date_format("time", "yyyy-MM"), EPOCH: F.lit(batch_id)})
        writer = keyed.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month", EPOCH).parquet(path)
        schema = f"{', '.join(f'{c} {t}' for c, t in rows.dtypes)}, month string, {EPOCH} long"
        return self.spark.read.schema(schema).parquet(path).where(F.col(EPOCH) <= batch_id)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rents = self._add(mkt.hourly_rents(batch), "rents", batch_id)
        ids = self._add(mkt.hourly_ids(batch), "listings", batch_id)
        own = rents.where(F.col(EPOCH) == batch_id)
        months = [r[0] for r in own.select("month").distinct().collect()]  # a batch touches few months
        hours = own.select("time").distinct()
        rents, ids = (x.where(F.col("month").isin(months)).join(hours, "time", "left_semi") for x in (rents, ids))
        _write_batch(mkt.market_of_hours(rents, ids), self.output, batch_id)


def run_stream_market(
    spark: SparkSession, folder: str, file_glob: str, run: StreamRun, available_now: bool = True, files_per_batch: int | None = None,
):
    """Hourly market figures over snapshot files landing in ``folder`` or in ``month=YYYY-MM`` folders there."""
    stream = table_stream(spark, folder, file_glob, SNAPSHOT_SCHEMA, files_per_batch)
    return _run(stream, run, MarketSink(spark, run), "append", available_now)


def stream_market(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "market")
    run_stream_market(spark, table_pattern(data_dir, "price_snapshots"), "*", run)
    return latest_per_key(spark, run.output, ["time"])


# ---------------------------------------------------------------- monitoring


CALL_SCHEMA = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("instance", T.StringType()),
    T.StructField("handler", T.StringType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("latency_s", T.DoubleType()),
    T.StructField("batch_size", T.IntegerType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("model_source", T.StringType()),
])


def monitoring_windows(calls: DataFrame, lateness: str = "20 minutes") -> DataFrame:
    """Latency quantiles, call rate and mean batch size in 1-minute windows sliding by 5 s."""
    stats = mon.latency_stats()
    agg = (
        calls.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 minute", "5 seconds").alias("w"))
        .agg(
            *[v.alias(k) for k, v in stats.items()],
            F.count_if(mon.is_call()).alias("_calls"),
            F.avg("batch_size").alias("_batch"),
        )
    )
    return agg.select(
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        *mon.quantile_columns(),
        (F.col("_calls") / 60.0).alias("rate"),
        F.coalesce(F.col("_batch"), F.lit(1.0)).alias("mean_batch_size"),
    )


def run_stream_monitoring(spark: SparkSession, folder: str, file_glob: str, run: StreamRun, available_now: bool = True):
    stream = table_stream(spark, folder, file_glob, CALL_SCHEMA)
    return _run(monitoring_windows(stream), run, lambda df, bid: _write_batch(df, run.output, bid), "update", available_now)


def stream_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    run = StreamRun.fresh(spark, "monitoring")
    run_stream_monitoring(spark, table_pattern(data_dir, "call_log"), "*", run)
    return latest_per_key(spark, run.output, ["window_start"])


# ---------------------------------------------------------------- ingest


class IngestSink:
    """Applies one micro-batch of the feed to the listings and snapshot tables.

    A micro-batch only writes what it brings: its quarantine, its observations
    (the listings delta) and its snapshots, each under its own batch id, so the
    cost of a batch follows the batch, not the size of the listings state.
    The current state is the last compacted base merged with the deltas after
    it; every ``compact_every`` batches that merge is written as a new base
    version. The merge is associative and idempotent, so the state does not
    depend on where batches or compactions fall, and a replayed batch rewrites
    the same folders.
    """

    def __init__(self, spark: SparkSession, initial_state: DataFrame, root: str, compact_every: int = 24):
        self.spark = spark
        self.initial_state = initial_state
        self.root = root
        self.compact_every = max(1, compact_every)
        self.listings = VersionedTable(spark, f"{root}/tables", "listings")

    @property
    def deltas_path(self) -> str:
        return f"{self.root}/batches"

    def _deltas_after(self, after: int, upto: int | None = None) -> DataFrame | None:
        deltas = read_if_present(lambda: self.spark.read.parquet(self.deltas_path))
        if deltas is None:
            return None
        cond = F.col("batch_id") > F.lit(after)
        if upto is not None:
            cond = cond & (F.col("batch_id") <= F.lit(upto))
        return deltas.filter(cond).drop("batch_id")

    def state(self, upto: int | None = None) -> DataFrame:
        """Listings as of batch ``upto`` (default: every batch written so far)."""
        version = self.listings.current_version()
        base = self.listings.read() if version is not None else self.initial_state
        after = int(version) if version is not None else -1
        deltas = self._deltas_after(after, upto)
        if deltas is None:
            return base.select(*LISTING_COLUMNS)
        return ing.upsert_listings(base, deltas)

    def compact(self, upto: int) -> None:
        """Write the state as of batch ``upto`` as a new base version, unless one that late exists.

        A batch replayed after its compaction leaves the base as it is.
        """
        version = self.listings.current_version()
        if version is not None and int(version) >= upto:
            return
        self.listings.write(self.state(upto), batch_version(upto))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = ing.reject_incomplete(batch).persist()
        ing.rejected(classified).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch_id={batch_id}")
        obs_path = f"{self.deltas_path}/batch_id={batch_id}"
        ing.normalize_feed(ing.accepted(classified)).write.mode("overwrite").parquet(obs_path)
        classified.unpersist()
        observations = self.spark.read.parquet(obs_path)
        snapshots = ing.with_month(ing.snapshot_rows(observations))
        (
            snapshots.sortWithinPartitions("month", "source", "external_id")
            .write.mode("overwrite")
            .partitionBy("month")
            .parquet(f"{self.root}/price_snapshots/batch_id={batch_id}")
        )
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)
        log.info("ingested batch %d", batch_id)


def run_stream_ingest(
    spark: SparkSession, folder: str, file_glob: str, initial_state: DataFrame, root: str,
    checkpoint: str, available_now: bool = True, compact_every: int = 24,
    files_per_batch: int | None = None,
):
    sink = IngestSink(spark, initial_state, root, compact_every)
    stream = feed_stream_source(spark, folder, file_glob, files_per_batch)
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    )
    query = query.trigger(availableNow=True) if available_now else query.trigger(processingTime="1 hour")
    handle = query.start()
    if available_now:
        handle.awaitTermination()
        if handle.exception() is not None:
            raise RuntimeError(str(handle.exception()))
    return sink


def ingested_history(spark: SparkSession, root: str, earlier: DataFrame | None = None) -> DataFrame:
    """The snapshots that the stream has appended, after those of ``earlier``, the history before it."""
    full = T.StructType(list(SNAPSHOT_SCHEMA.fields) + [T.StructField("month", T.StringType())])
    schema = T.StructType(list(full.fields) + [T.StructField("batch_id", T.LongType())])
    new = spark.read.schema(schema).parquet(f"{root}/price_snapshots").select(*SNAPSHOT_COLUMNS, "month")
    return new if earlier is None else ing.with_month(earlier.select(*SNAPSHOT_COLUMNS)).unionByName(new)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings state after streaming the whole landed feed into it."""
    from rentlens.session import read_table

    root = new_run_dir(spark, "streams/ingest")
    sink = run_stream_ingest(
        spark, table_pattern(data_dir, "raw_ads"), "*", read_table(spark, data_dir, "listings"), root, f"{root}/checkpoint"
    )
    return sink.state().select(*LISTING_COLUMNS)


# ---------------------------------------------------------------- scoring


class ScoringSink:
    """Scores each micro-batch of calls with the champion of that moment.

    ``champion()`` gives the champion's run and ``load(run)`` its model, which is loaded
    only when the version changes. If that fails, the model in use stays in use.
    """

    def __init__(self, spark: SparkSession, champion, load, stations: DataFrame, output: str):
        self.spark = spark
        self.champion = champion
        self.load = load
        self.stations = stations
        self.output = output
        self.current = None

    def model_in_use(self):
        try:
            run = self.champion()
            if run is None:
                raise ValueError("no promoted model run")
            if self.current is None or run["version"] != self.current[0]["version"]:
                self.current = run, self.load(run)
        except Exception as err:
            if self.current is None:
                raise
            log.warning("champion reload failed, keeping version %s: %s", self.current[0]["version"], err)
        return self.current

    def __call__(self, calls: DataFrame, batch_id: int) -> None:
        from rentlens.plans.scoring import score_prepared

        run, model = self.model_in_use()
        items = sc.explode_batches(calls)
        items = spatial.resolve_request_station(items, self.stations)
        prepared = sc.prepared_requests(spatial.fill_center_distance(items))
        scored = score_prepared(prepared, model, run, ["batch_id", "position"])
        _write_batch(scored, self.output, batch_id)


def run_stream_scoring(
    spark: SparkSession, folder: str, file_glob: str, schema, champion, load, stations: DataFrame,
    run: StreamRun, available_now: bool = True, files_per_batch: int | None = None,
):
    sink = ScoringSink(spark, champion, load, stations, run.output)
    stream = table_stream(spark, folder, file_glob, schema, files_per_batch)
    return _run(stream, run, sink, "append", available_now)


def stream_scoring(
    spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams(), registry=None
) -> DataFrame:
    """Scores of every accepted call item, each with the champion version of its micro-batch."""
    from rentlens.plans.models import load_champion, registry_of
    from rentlens.session import read_table

    calls = read_table(spark, data_dir, "score_batches")
    run = StreamRun.fresh(spark, "scoring")
    registry = registry or registry_of(spark, data_dir)
    run_stream_scoring(
        spark, table_pattern(data_dir, "score_batches"), "*", calls.schema, registry.champion,
        lambda row: load_champion(spark, data_dir, row, params, registry),
        read_table(spark, data_dir, "metro_stations"), run,
    )
    return spark.read.parquet(run.output).drop(EPOCH)


# The same sliding windows in SQL: each call counts in the twelve 1-minute
# windows, starting on 5-second marks, that contain it.
def _window_quantile_sql(q: float) -> str:
    parts = []
    for i, edge in enumerate(LATENCY_EDGES_MS):
        lo = 0 if i == 0 else LATENCY_EDGES_MS[i - 1]
        c_lo = "0" if i == 0 else f"c{i - 1}"
        parts.append(f"WHEN c{i} >= n * {q} THEN {lo} + ({edge} - {lo}) * (n * {q} - {c_lo}) / (c{i} - {c_lo})")
    return "CASE WHEN n = 0 THEN NULL " + " ".join(parts) + f" ELSE {LATENCY_EDGES_MS[-1]} END"


STREAM_MONITORING_SQL = (
    "WITH w AS (SELECT c.*, make_timestamp(((epoch_us(ts) // 5000000) * 5 - 5 * k) * 1000000) AS window_start "
    "FROM call_log c, range(0, 12) AS r(k)), m AS (SELECT window_start, "
    "window_start + INTERVAL 1 MINUTE AS window_end, count(latency_s) AS n, "
    + ", ".join(f"count(*) FILTER (WHERE latency_s * 1000 <= {e}) AS c{i}" for i, e in enumerate(LATENCY_EDGES_MS))
    + ", count(*) FILTER (WHERE handler NOT IN ('/metrics', '/health', '/livez', '/readyz')) AS calls, "
    "avg(batch_size) AS b FROM w GROUP BY 1) "
    "SELECT window_start, window_end, "
    + ", ".join(f"CAST({_window_quantile_sql(q)} AS DOUBLE) AS {name}" for q, name in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")))
    + ", calls / 60.0 AS rate, coalesce(b, 1.0)::DOUBLE AS mean_batch_size FROM m"
)
