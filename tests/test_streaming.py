import tempfile

from pyspark.sql import functions as F
from rentlens.operators import ingest as ing
from rentlens.plans import market as market_jobs
from rentlens.streaming import jobs as streams
from tests.oracle import assert_same


def _land(df, folder, parts):
    """Append the rows of ``df`` to ``folder`` as ``parts`` consecutive arrivals, in file order."""
    ordered = df.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    for p in range(parts):
        lo, hi = n * p // parts, n * (p + 1) // parts
        chunk = ordered.filter((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos")
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_ingest_stream_equals_batch_across_restarts(spark, sf_mid):
    raw = spark.read.parquet(f"{sf_mid}/raw_ads.parquet")
    listings = spark.read.parquet(f"{sf_mid}/listings.parquet")
    work = tempfile.mkdtemp(prefix="rentlens-stream-")
    landing, root = f"{work}/landing", f"{work}/ingest"
    # Arrival order is scrambled on purpose: late rows must not overwrite newer ones.
    half = raw.withColumn("_h", F.abs(F.xxhash64("id", "collected_at", "source")) % 2)
    _land(half.filter("_h = 0").drop("_h"), landing, 2)
    streams.run_stream_ingest(spark, landing, "*.parquet", listings, root, f"{work}/ckpt", compact_every=3, files_per_batch=1)
    _land(half.filter("_h = 1").drop("_h"), landing, 2)
    # Restart on the same checkpoint: only the new files are read (a compaction
    # falls after the third batch, one delta stays on top of it).
    sink = streams.run_stream_ingest(spark, landing, "*.parquet", listings, root, f"{work}/ckpt", compact_every=3, files_per_batch=1)
    assert sink.listings.current_version() is not None
    # A third start finds nothing new and changes nothing.
    sink = streams.run_stream_ingest(spark, landing, "*.parquet", listings, root, f"{work}/ckpt", compact_every=3, files_per_batch=1)
    got = sink.state()
    expected = ing.upsert_listings(listings, ing.observations(raw))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    history = streams.ingested_history(spark, root)
    assert history.count() == ing.observations(raw).count()


def test_replayed_batch_after_a_compaction_changes_nothing(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/raw_ads.parquet")
    listings = spark.read.parquet(f"{sf_small}/listings.parquet")
    before = spark.read.parquet(f"{sf_small}/price_snapshots.parquet")
    root = tempfile.mkdtemp(prefix="rentlens-stream-")
    sink = streams.IngestSink(spark, listings, root, compact_every=1)
    sink(raw, 0)
    sink(raw, 0)
    expected = ing.upsert_listings(listings, ing.observations(raw))
    assert sink.state().exceptAll(expected).count() == 0
    assert sink.state().count() == expected.count()
    history = streams.ingested_history(spark, root, before)
    assert history.count() == before.count() + ing.observations(raw).count()


def test_market_stream_equals_batch(spark, sf_mid):
    snaps = spark.read.parquet(f"{sf_mid}/price_snapshots.parquet")
    work = tempfile.mkdtemp(prefix="rentlens-stream-")
    _land(snaps, f"{work}/landing", 3)
    run = streams.StreamRun(f"{work}/ckpt", f"{work}/out")
    streams.run_stream_market(spark, f"{work}/landing", "*.parquet", run, files_per_batch=1)
    got = streams.latest_per_key(spark, run.output, ["time"])
    assert_same(got, sf_mid, market_jobs.HOURLY_MARKET_SQL)


def test_market_state_counts_a_replayed_batch_once_and_needs_no_history(spark, tmp_path):
    def rows(*found):
        table = spark.createDataFrame([("a", i, r, t) for i, r, t in found], "source string, external_id string, monthly_rent long, t string")
        return table.select("source", "external_id", "monthly_rent", F.to_timestamp("t").alias("collected_at"))

    sink = streams.MarketSink(spark, run := streams.StreamRun(f"{tmp_path}/ckpt", f"{tmp_path}/out"))
    first, second = rows(("1", 100, "2024-01-01 10:05:00"), ("2", 300, "2024-01-01 10:06:00")), rows(("1", 500, "2024-01-01 10:07:00"))
    for batch, number in ((first, 0), (second, 1), (second, 1)):
        sink(batch, number)
    got = streams.latest_per_key(spark, run.output, ["time"]).drop("time").collect()
    assert [tuple(r) for r in got] == [(3, 2, 200, 300, 400)]


def test_monitoring_stream_equals_batch_windows(spark, sf_mid):
    calls = spark.read.parquet(f"{sf_mid}/call_log.parquet")
    work = tempfile.mkdtemp(prefix="rentlens-stream-")
    _land(calls, f"{work}/landing", 3)
    run = streams.StreamRun(f"{work}/ckpt", f"{work}/out")
    streams.run_stream_monitoring(spark, f"{work}/landing", "*.parquet", run)
    got = streams.latest_per_key(spark, run.output, ["window_start"])
    expected = streams.monitoring_windows(calls)
    assert got.count() == expected.count()
    assert got.exceptAll(expected.select(*got.columns)).count() == 0


def test_market_stream_over_month_folders(spark, sf_mid):
    snaps = spark.read.parquet(f"{sf_mid}/price_snapshots.parquet")
    work = tempfile.mkdtemp(prefix="rentlens-stream-")
    landing = f"{work}/landing"
    ordered = snaps.coalesce(1).withColumn("_pos", F.monotonically_increasing_id())
    n = ordered.count()
    for p in range(3):
        chunk = ordered.filter((F.col("_pos") >= n * p // 3) & (F.col("_pos") < n * (p + 1) // 3)).drop("_pos")
        chunk.withColumn("month", F.date_format("collected_at", "yyyy-MM")).write.mode("append").partitionBy(
            "month").parquet(landing)
    run = streams.StreamRun(f"{work}/ckpt", f"{work}/out")
    streams.run_stream_market(spark, landing, "*.parquet", run)
    got = streams.latest_per_key(spark, run.output, ["time"])
    assert_same(got, sf_mid, market_jobs.HOURLY_MARKET_SQL)


def test_monitoring_stream_matches_sql(spark, sf_mid):
    assert_same(streams.stream_monitoring(spark, sf_mid), sf_mid, streams.STREAM_MONITORING_SQL)
