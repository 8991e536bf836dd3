"""Properties: nothing lost in validation, stable splits, batching-independent upserts."""

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rentlens.operators import ingest as ing
from rentlens.operators import modeling as mdl


def test_split_is_stable_as_data_grows(spark, data_root):
    small = spark.read.parquet(f"{data_root}/sf0.001/listings.parquet").select("source", "external_id")
    large = spark.read.parquet(f"{data_root}/sf0.01/listings.parquet").select("source", "external_id")
    a = small.withColumn("s", mdl.split_of())
    b = large.withColumn("s", mdl.split_of())
    changed = a.join(b.withColumnRenamed("s", "s_large"), ["source", "external_id"]).filter(
        F.col("s") != F.col("s_large")
    )
    assert changed.count() == 0


_T0 = datetime(2024, 1, 1)
# Observations made up for the test: a few keys, distinct collection times.
_obs = st.lists(
    st.tuples(st.integers(1, 4), st.sampled_from(["feed_a", "feed_b"]), st.integers(10, 30), st.integers(0, 500)),
    min_size=1, max_size=12, unique_by=lambda t: (t[0], t[1], t[3]),
)

OBS_SCHEMA = (
    "source string, external_id bigint, url string, monthly_rent bigint, rooms int, area double, floor int, "
    "floors_total int, address string, latitude double, longitude double, metro string, metro_distance_m int, "
    "seller_type string, description string, published_at timestamp, collected_at timestamp"
)


def _batch(spark, rows):
    data = [
        (src, key, f"http://x/{key}", rent * 1000, 1, 40.0, 2, 9, None, 55.7, 37.6, None, None, None, None, None,
         _T0 + timedelta(minutes=minute))
        for key, src, rent, minute in rows
    ]
    return spark.createDataFrame(data, OBS_SCHEMA)


def _empty_state(spark):
    return ing.upsert_listings(
        spark.createDataFrame([], ", ".join(f"{c} string" for c in ("source", "external_id")) + ", url string, "
                              "monthly_rent bigint, rooms int, area double, floor int, floors_total int, address string, "
                              "location struct<lon:double,lat:double>, metro string, metro_distance_m int, "
                              "seller_type string, description string, published_at timestamp, "
                              "first_seen_at timestamp, last_seen_at timestamp"),
        _batch(spark, []).limit(0),
    )


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(first=_obs, second=_obs)
def test_upsert_does_not_depend_on_batching(spark, first, second):
    # Distinct times per key across both batches, so the winner is never a tie.
    seen = {(k, s, m) for k, s, _, m in first}
    second = [r for r in second if (r[0], r[1], r[3]) not in seen]
    state = _empty_state(spark)
    one_by_one = ing.upsert_listings(ing.upsert_listings(state, _batch(spark, first)), _batch(spark, second))
    together = ing.upsert_listings(state, _batch(spark, first + second))
    replayed = ing.upsert_listings(one_by_one, _batch(spark, first))
    def rows(df):
        return sorted(map(tuple, df.collect()))

    assert rows(one_by_one) == rows(together) == rows(replayed)
