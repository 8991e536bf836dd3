"""Market statistics over the price-snapshot history.

Every snapshot row counts once, so a listing seen ten times weighs ten times,
and listings are counted by ``external_id`` alone, whatever their source.
Callers narrow the history (by time or source) before calling.

All aggregates are built-in Spark aggregates with partial (map-side)
aggregation: exact quantiles use ``percentile``, whose buffer is a map of
distinct value to count, so a hot listing repeated millions of times costs one
map entry per distinct rent, not one per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.config import HIGH_RENT_FLOOR, HIGH_RENT_TOP, LOW_HIGH_EDGE, PRICE_BANDS

RENT = "monthly_rent"
ID = "external_id"
TS = "collected_at"
QUARTILES = (0.25, 0.5, 0.75)


def clock_hour(ts: str | Column = TS) -> Column:
    """Start of the UTC clock hour of a timestamp (session time zone is UTC)."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def rounded_long(c: Column) -> Column:
    """Round half to even to a whole number and type it as bigint."""
    return F.bround(c, 0).cast("long")


def total_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.agg(F.count(F.lit(1)).alias("total_snapshots"))


def unique_listings(snapshots: DataFrame) -> DataFrame:
    return snapshots.agg(F.count_distinct(ID).alias("unique_listings"))


def median_rent(snapshots: DataFrame) -> DataFrame:
    return snapshots.agg(rounded_long(F.percentile(RENT, 0.5)).alias("median_rent"))


def average_rent(snapshots: DataFrame) -> DataFrame:
    return snapshots.agg(rounded_long(F.avg(RENT)).alias("avg_rent"))


def market_overview(snapshots: DataFrame) -> DataFrame:
    """The dashboard's four headline figures.

    Rents are counted first and the median is weighted by these counts. Distinct listings
    are counted apart: in one aggregate, every listing would get a buffer of rents.
    """
    rents = snapshots.groupBy(RENT).agg(F.count(F.lit(1)).alias("_n"), F.lit(0).cast("long").alias("_ids"))
    ids = snapshots.agg(F.count_distinct(ID).alias("_ids")).select(
        F.lit(None).cast(snapshots.schema[RENT].dataType).alias(RENT), F.lit(0).cast("long").alias("_n"), "_ids"
    )
    priced = F.sum(F.when(F.col(RENT).isNotNull(), F.col("_n")))
    return rents.unionByName(ids).agg(
        F.sum("_n").alias("total_snapshots"),
        F.sum("_ids").alias("unique_listings"),
        rounded_long(F.percentile(RENT, 0.5, F.col("_n"))).alias("median_rent"),
        rounded_long(F.sum(F.col(RENT).cast("double") * F.col("_n")) / priced).alias("avg_rent"),
    )


def market_summary(snapshots: DataFrame) -> DataFrame:
    """Count, mean and median in one unrounded row."""
    return snapshots.agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.avg(RENT).cast("double").alias("avg_rent"),
        F.percentile(RENT, 0.5).cast("double").alias("median_rent"),
    )


def hourly_volume(snapshots: DataFrame) -> DataFrame:
    """Snapshots and distinct listings per non-empty clock hour, in time order."""
    return (
        snapshots.groupBy(clock_hour().alias("time"))
        .agg(
            F.count(F.lit(1)).alias("total_snapshots"),
            F.count_distinct(ID).alias("unique_listings"),
        )
        .orderBy("time")
    )


def hourly_active_listings(snapshots: DataFrame) -> DataFrame:
    return snapshots.groupBy(clock_hour().alias("hour")).agg(
        F.count_distinct(ID).alias("active_listings")
    )


def hourly_quartiles(snapshots: DataFrame) -> DataFrame:
    """Exact rent quartiles per clock hour, rounded half to even."""
    q = F.percentile(RENT, list(QUARTILES))
    return (
        snapshots.groupBy(clock_hour().alias("time"))
        .agg(q.alias("q"))
        .select(
            "time",
            rounded_long(F.col("q")[0]).alias("p25"),
            rounded_long(F.col("q")[1]).alias("median"),
            rounded_long(F.col("q")[2]).alias("p75"),
        )
        .orderBy("time")
    )


def hourly_rents(snapshots: DataFrame) -> DataFrame:
    """How often each rent occurs in each clock hour; such counts of several batches add up."""
    return snapshots.groupBy(clock_hour().alias("time"), RENT).agg(F.count(F.lit(1)).alias("n"))


def hourly_ids(snapshots: DataFrame) -> DataFrame:
    """The listings seen in each clock hour."""
    return snapshots.select(clock_hour().alias("time"), ID).distinct()


def market_of_hours(rents: DataFrame, ids: DataFrame) -> DataFrame:
    """Per clock hour: snapshots, distinct listings and rounded rent quartiles.

    Takes ``hourly_rents`` and ``hourly_ids`` of one or more batches together. Listings and
    rents are aggregated apart, for the reason given at ``market_overview``.
    """
    sums = rents.groupBy("time", RENT).agg(F.sum("n").alias("n"))
    figures = sums.groupBy("time").agg(F.sum("n").alias("total_snapshots"), F.percentile(RENT, list(QUARTILES), F.col("n")).alias("q"))
    volume = ids.groupBy(F.col("time").alias("_hour")).agg(F.count_distinct(ID).alias("unique_listings"))
    return figures.join(volume, F.col("time").eqNullSafe(F.col("_hour"))).select(
        "time",
        "total_snapshots",
        "unique_listings",
        rounded_long(F.col("q")[0]).alias("p25"),
        rounded_long(F.col("q")[1]).alias("median"),
        rounded_long(F.col("q")[2]).alias("p75"),
    )


def hourly_market(snapshots: DataFrame) -> DataFrame:
    """Per clock hour: snapshots, distinct listings and rounded rent quartiles."""
    return market_of_hours(hourly_rents(snapshots), hourly_ids(snapshots))


def rent_trend(snapshots: DataFrame, listings: DataFrame) -> DataFrame:
    """The median rent of each room count per month, and its change from the month before.

    Snapshots without a listing, or whose listing has no room count, form a group of their
    own. A month without snapshots breaks the comparison. The history is counted per
    listing, month and rent before it meets the listings, so a listing seen millions of
    times stays small.
    """
    key = ["source", ID]
    month = F.date_trunc("month", TS).alias("_month")
    counted = snapshots.groupBy(*key, month, RENT).agg(F.count(F.lit(1)).alias("_n"))
    rooms = listings.select(*key, "rooms").dropDuplicates(key)
    sums = counted.join(rooms, key, "left").groupBy("_month", "rooms", RENT).agg(F.sum("_n").alias("_n"))
    medians = sums.groupBy("_month", "rooms").agg(
        F.sum("_n").alias("snapshots"), rounded_long(F.percentile(RENT, 0.5, F.col("_n"))).alias("median_rent")
    )
    by_month = Window.partitionBy("rooms").orderBy("_month")  # one row per month
    follows = F.lag("_month").over(by_month) == F.add_months("_month", -1).cast("timestamp")
    change = F.col("median_rent") - F.col("previous_median")
    return medians.withColumn("previous_median", F.when(follows, F.lag("median_rent").over(by_month))).select(
        F.date_format("_month", "yyyy-MM").alias("month"),
        "rooms",
        "snapshots",
        "median_rent",
        "previous_median",
        change.alias("change_rub"),
        F.when(F.col("previous_median") != 0, F.lit(100.0) * change / F.col("previous_median")).alias("change_pct"),
    )


def price_band(rent: Column) -> Column:
    """Label of the rent band; upper bounds are strict."""
    expr = None
    for upper, label in PRICE_BANDS:
        if upper is None:
            return expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
        cond = rent < F.lit(upper)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def price_segments(snapshots: DataFrame) -> DataFrame:
    return (
        snapshots.groupBy(price_band(F.col(RENT)).alias("category"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy("category")
    )


def low_high_split(snapshots: DataFrame, edge: int = LOW_HIGH_EDGE) -> DataFrame:
    segment = F.when(F.col(RENT) < F.lit(edge), F.lit("low")).otherwise(F.lit("high"))
    return snapshots.groupBy(segment.alias("segment")).agg(F.count(F.lit(1)).alias("count"))


def high_rent_frequencies(
    snapshots: DataFrame, floor: int = HIGH_RENT_FLOOR, top: int = HIGH_RENT_TOP
) -> DataFrame:
    """Counts per exact rent above ``floor`` for the ``top`` smallest such rents."""
    return (
        snapshots.filter(F.col(RENT) > F.lit(floor))
        .groupBy(RENT)
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(RENT)
        .limit(top)
    )


def approx_median_rent(snapshots: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median from a Greenwald-Khanna sketch: rank error at most 1/accuracy of n."""
    return snapshots.agg(
        F.percentile_approx(RENT, 0.5, accuracy).cast("long").alias("median_rent")
    )


def approx_hourly_quartiles(snapshots: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per-hour quartiles from one sketch per hour; rank error at most 1/accuracy."""
    q = F.percentile_approx(RENT, list(QUARTILES), accuracy)
    return (
        snapshots.groupBy(clock_hour().alias("time"))
        .agg(q.alias("q"))
        .select(
            "time",
            F.col("q")[0].cast("long").alias("p25"),
            F.col("q")[1].cast("long").alias("median"),
            F.col("q")[2].cast("long").alias("p75"),
        )
        .orderBy("time")
    )


def approx_hourly_active_listings(snapshots: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct listings per hour from one HyperLogLog sketch per hour.

    With ``lg_k`` = 14 the relative standard error is about 0.8%. Small hours
    stay in the sketch's exact coupon mode, so their counts are exact.
    """
    return snapshots.groupBy(clock_hour().alias("hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(ID, lg_k)).cast("long").alias("active_listings")
    )


def series_summary(volume: DataFrame) -> DataFrame:
    """Sum, mean, max and latest value of each hourly series (nulls skipped)."""
    long_form = volume.unpivot(
        "time", ["total_snapshots", "unique_listings"], "series", "value"
    ).filter(F.col("value").isNotNull())
    return long_form.groupBy("series").agg(
        F.sum("value").cast("double").alias("total"),
        F.avg("value").cast("double").alias("mean"),
        F.max("value").cast("double").alias("max"),
        F.max_by("value", "time").cast("double").alias("last"),
    )


def price_changes(snapshots: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Every change of rent between consecutive snapshots of a listing.

    Consecutive means ordered by collection time (then rent). One promoted
    listing can hold a large share of all snapshots, so the window never spans
    a whole listing: rows are windowed per (listing, time bucket), and the
    first row of each bucket takes its predecessor from the last row of the
    listing's previous bucket, found over a table with one row per bucket.
    """
    key = ["source", ID]
    bucket = F.floor(F.unix_seconds(F.col(TS)) / F.lit(bucket_seconds)).cast("long")
    rows = snapshots.select(*key, RENT, TS, bucket.alias("_b"))
    in_bucket = Window.partitionBy(*key, "_b").orderBy(TS, RENT)
    whole_bucket = Window.partitionBy(*key, "_b")
    rows = rows.withColumns({
        "_prev": F.lag(RENT).over(in_bucket),
        "_pos": F.row_number().over(in_bucket),
        "_size": F.count(F.lit(1)).over(whole_bucket),
    })
    # The bucket's last row, taken from the same sorted partitions (no aggregate).
    tails = rows.filter(F.col("_pos") == F.col("_size")).select(*key, "_b", F.col(RENT).alias("_last"))
    tails = tails.withColumn(
        "_before", F.lag("_last").over(Window.partitionBy(*key).orderBy("_b"))
    ).select(*key, "_b", "_before")
    joined = rows.join(tails, [*key, "_b"], "left")
    previous = F.when(F.col("_pos") == 1, F.col("_before")).otherwise(F.col("_prev"))
    return joined.select(
        *key,
        F.col(TS).alias("changed_at"),
        previous.alias("old_rent"),
        F.col(RENT).alias("new_rent"),
    ).filter(F.col("old_rent").isNotNull() & (F.col("old_rent") != F.col("new_rent"))).withColumn(
        "change", F.col("new_rent") - F.col("old_rent")
    )


def station_rent_index(snapshots: DataFrame, listing_stations: DataFrame) -> DataFrame:
    """Median rent per square metre per nearest station and month.

    ``listing_stations`` has one row per listing: source, external_id,
    station_id, station_name and area. Snapshots are first reduced to counts
    per (listing, month, rent), so a listing seen millions of times becomes a
    handful of rows before the join; the median is then weighted by those
    counts. Listings without a positive area or a station are left out.
    """
    key = ["source", ID]
    counted = snapshots.groupBy(*key, F.date_format(TS, "yyyy-MM").alias("month"), RENT).agg(
        F.count(F.lit(1)).alias("_n")
    )
    dims = listing_stations.filter(F.col("area") > 0).select(*key, "station_id", "station_name", "area")
    joined = counted.join(dims, key).withColumn("_per_m2", F.col(RENT) / F.col("area"))
    return joined.groupBy("station_id", "station_name", "month").agg(
        F.sum("_n").cast("long").alias("snapshots"),
        F.count_distinct(*key).alias("listings"),
        F.bround(F.percentile("_per_m2", 0.5, F.col("_n")), 2).alias("median_rent_per_m2"),
    )


def listing_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Per listing: first and last snapshot, days on market, snapshots and price changes."""
    key = ["source", ID]
    spans = snapshots.groupBy(*key).agg(
        F.min(TS).alias("first_seen"),
        F.max(TS).alias("last_seen"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    changes = price_changes(snapshots).groupBy(*key).agg(F.count(F.lit(1)).alias("price_changes"))
    return spans.join(changes, key, "left").select(
        *key,
        "first_seen",
        "last_seen",
        ((F.unix_micros("last_seen") - F.unix_micros("first_seen")) / 86_400_000_000.0).alias("days_on_market"),
        "snapshots",
        F.coalesce("price_changes", F.lit(0)).cast("long").alias("price_changes"),
    )


def daily_supply(snapshots: DataFrame) -> DataFrame:
    """Listings on the market per day, how many came and went, and their median rent.

    A listing is on the market from its first snapshot's day to its last one's, with the
    rent of its latest snapshot so far; days without any snapshot have no row. Listings
    become steps (one more, or one less, with this rent from this day on), and the steps
    are added up per rent. So after the first grouping the rows grow with rents and days,
    whatever the number of listings and however long they stay.
    """
    key = ["source", ID]
    latest = snapshots.filter(F.col(TS).isNotNull()).groupBy(*key, F.to_date(TS).alias("day")).agg(F.max(F.struct(TS, RENT))[RENT].alias(RENT))
    of_listing = Window.partitionBy(*key).orderBy("day")  # one row per day
    stays = latest.select("day", RENT, F.lag("day").over(of_listing).isNull().alias("_new"), F.lead("day").over(of_listing).alias("_next"))
    none = F.lit(0)
    start = F.struct("day", F.lit(1).alias("n"), F.lit(1).alias("seen"), F.col("_new").cast("int").alias("appeared"), F.col("_next").isNull().cast("int").alias("gone"))
    stop = F.struct(F.coalesce("_next", F.date_add("day", 1)).alias("day"), F.lit(-1).alias("n"), none.alias("seen"), none.alias("appeared"), none.alias("gone"))
    steps = stays.select(RENT, F.inline(F.array(start, stop))).groupBy(RENT, "day").agg(*[F.sum(c).alias(c) for c in ("n", "seen", "appeared", "gone")])
    of_rent = Window.partitionBy(RENT).orderBy("day")  # one row per day
    levels = steps.withColumns({"n": F.sum("n").over(of_rent), "_next": F.lead("day").over(of_rent)}).filter("n > 0")
    days = levels.withColumn("_day", F.explode(F.sequence("day", F.date_sub("_next", 1))))
    first = F.col("_day") == F.col("day")
    return days.groupBy(F.col("_day").alias("day")).agg(
        F.sum("n").alias("active"),
        F.sum(F.when(first, F.col("appeared")).otherwise(0)).alias("appeared"),
        F.sum(F.when(first, F.col("gone")).otherwise(0)).alias("last_seen"),
        rounded_long(F.percentile(RENT, 0.5, F.col("n"))).alias("median_rent"),
        F.max(first & (F.col("seen") > 0)).alias("_seen"),
    ).filter("_seen").drop("_seen")
