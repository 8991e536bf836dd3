"""From the raw feed to typed observations, listings state and price history.

``reject_incomplete`` -> ``normalize_feed`` is one narrow stage (no shuffle).
``upsert_listings`` reduces a batch to one winner per key (partial
aggregation collapses a hot listing's many observations before the shuffle)
and joins it to the state on the key; the rule "latest observation wins,
first-seen time is the minimum" makes replays harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.config import TRANSPORT_TYPES
from rentlens.functions import text as tx
from rentlens.schemas import (
    LISTING_COLUMNS,
    LISTING_VALUE_COLUMNS,
    RAW_COLUMNS,
    SCAN_COLUMNS,
    SNAPSHOT_COLUMNS,
    STATION_COLUMNS,
)

REASON = "reject_reason"


def reject_reason(raw: DataFrame) -> Column:
    """The first reason a raw ad cannot become an observation, else NULL."""
    c = F.col
    bad_value = ~(
        tx.is_decimal_text(c("id"))
        & tx.is_decimal_text(c("price"))
        & tx.is_decimal_text(c("rooms"))
        & tx.is_decimal_text(c("floor"))
        & tx.is_decimal_text(c("floors_total"))
        & tx.is_number_text(c("area_m2"))
        & tx.is_number_text(c("lat"))
        & tx.is_number_text(c("lng"))
    )
    return (
        F.when(c("id").isNull(), F.lit("missing id"))
        .when(c("price").isNull(), F.lit("missing price"))
        .when(
            c("rooms").isNull() | c("area_m2").isNull() | c("floor").isNull() | c("floors_total").isNull(),
            F.lit("missing rooms/area/floor"),
        )
        .when(c("lat").isNull() | c("lng").isNull(), F.lit("missing lat/lng"))
        .when(c("url").isNull() | (c("url") == ""), F.lit("missing url"))
        .when(bad_value, F.lit("bad value"))
    )


def reject_incomplete(raw: DataFrame) -> DataFrame:
    """Every raw row with ``reject_reason`` (NULL when accepted)."""
    return raw.select(*RAW_COLUMNS, reject_reason(raw).alias(REASON))


def accepted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col(REASON).isNotNull())


def parse_feed_text(raw: DataFrame) -> DataFrame:
    """Station metres and publication time read from the feed's free text."""
    return raw.select(
        "id",
        "source",
        "collected_at",
        "metro_nearest_after",
        tx.station_metres(F.col("metro_nearest_after")).alias("metro_distance_m"),
        F.col("published_at").alias("published_at_text"),
        tx.iso_timestamp(F.col("published_at")).alias("published_at"),
    )


def normalize_feed(accepted_raw: DataFrame) -> DataFrame:
    """Typed observations from accepted raw ads (no range checks)."""
    c = F.col
    return accepted_raw.select(
        c("source"),
        tx.decimal_to_long(c("id")).alias("external_id"),
        c("url"),
        tx.decimal_to_long(c("price")).alias("monthly_rent"),
        tx.decimal_to_int(c("rooms")).alias("rooms"),
        tx.number_to_double(c("area_m2")).alias("area"),
        tx.decimal_to_int(c("floor")).alias("floor"),
        tx.decimal_to_int(c("floors_total")).alias("floors_total"),
        F.coalesce(F.nullif(c("address"), F.lit("")), c("address_user")).alias("address"),
        tx.number_to_double(c("lat")).alias("latitude"),
        tx.number_to_double(c("lng")).alias("longitude"),
        c("metro_nearest").alias("metro"),
        tx.station_metres(c("metro_nearest_after")).alias("metro_distance_m"),
        F.lit(None).cast("string").alias("seller_type"),
        c("description"),
        tx.iso_timestamp(c("published_at")).alias("published_at"),
        c("collected_at"),
    )


def observations(raw: DataFrame) -> DataFrame:
    """Accepted raw ads of every source as one batch of observations, repeats kept."""
    return normalize_feed(accepted(reject_incomplete(raw)))


def point(lon: Column, lat: Column) -> Column:
    """The stored point, or NULL unless both coordinates exist."""
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def listing_point(listings: DataFrame) -> Column:
    """A listing's point: the point column, else the legacy coordinate pair."""
    cols = set(listings.columns)
    legacy = (
        point(F.col("longitude"), F.col("latitude"))
        if {"latitude", "longitude"} <= cols
        else F.lit(None).cast("struct<lon:double,lat:double>")
    )
    return F.coalesce(F.col("location"), legacy) if "location" in cols else legacy


def listings_state(listings: DataFrame) -> DataFrame:
    """Listings in the single-point layout, whatever migration stage they are in."""
    return listings.withColumn("location", listing_point(listings)).select(*LISTING_COLUMNS)


def backfill_location(listings: DataFrame) -> DataFrame:
    """Fill the point from latitude/longitude where missing; drop the old pair."""
    return listings_state(listings)


def scan_tables(listings: DataFrame) -> DataFrame:
    """Listings with the point unpacked into latitude and longitude."""
    cols = set(listings.columns)
    has_loc = "location" in cols
    legacy_lat = F.col("latitude") if "latitude" in cols else F.lit(None).cast("double")
    legacy_lon = F.col("longitude") if "longitude" in cols else F.lit(None).cast("double")
    if has_loc:
        lat = F.when(F.col("location").isNotNull(), F.col("location.lat")).otherwise(legacy_lat)
        lon = F.when(F.col("location").isNotNull(), F.col("location.lon")).otherwise(legacy_lon)
    else:
        lat, lon = legacy_lat, legacy_lon
    out = listings.withColumns({"latitude": lat.cast("double"), "longitude": lon.cast("double")})
    return out.select(*SCAN_COLUMNS)


def observations_as_listings(batch: DataFrame) -> DataFrame:
    """Observations in listing layout: text id, stored point, seen times."""
    return batch.select(
        "source",
        F.col("external_id").cast("string").alias("external_id"),
        "url",
        "monthly_rent",
        "rooms",
        "area",
        "floor",
        "floors_total",
        "address",
        point(F.col("longitude"), F.col("latitude")).alias("location"),
        "metro",
        "metro_distance_m",
        "seller_type",
        "description",
        "published_at",
        F.col("collected_at").alias("first_seen_at"),
        F.col("collected_at").alias("last_seen_at"),
    )


def _rank(fresh: int) -> Column:
    """A row's rank for the merge: when it was seen, then batch over state, then
    the tie-break columns, then every other column so the winner is fully determined."""
    rest = [c for c in LISTING_VALUE_COLUMNS if c not in ("monthly_rent", "url", "description")]
    return F.struct(
        F.col("last_seen_at").alias("t"),
        F.lit(fresh).alias("fresh"),
        "monthly_rent",
        "url",
        "description",
        *rest,
    )


def upsert_listings(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge observations into listings by (source, external_id).

    The winning observation of a key has the latest ``collected_at``, ties to
    the greatest (monthly_rent, url, description), NULLs lowest. It replaces
    the old row, NULLs included, unless the old row was seen later. First and
    last seen times are the min and max over both.

    The batch is reduced to one winner per key first (partial aggregation
    collapses a listing seen many times), then joined to the state on the key:
    the state is shuffled and sorted once, and never aggregated.
    """
    key = ["source", "external_id"]
    new = (
        observations_as_listings(batch)
        .groupBy(*key)
        .agg(
            F.max(_rank(1)).alias("_new"),
            F.min("first_seen_at").alias("_new_first"),
            F.max("last_seen_at").alias("_new_last"),
        )
    )
    old = listings_state(state).select(
        *key,
        _rank(0).alias("_old"),
        F.col("first_seen_at").alias("_old_first"),
        F.col("last_seen_at").alias("_old_last"),
    )
    merged = old.join(new, key, "full_outer").select(
        *key,
        F.greatest("_old", "_new").alias("w"),
        F.least("_old_first", "_new_first").alias("first_seen_at"),
        F.greatest("_old_last", "_new_last").alias("last_seen_at"),
    )
    return merged.select(
        *key,
        *[F.col(f"w.{c}").alias(c) for c in LISTING_VALUE_COLUMNS],
        "first_seen_at",
        "last_seen_at",
    ).select(*LISTING_COLUMNS)


def snapshot_rows(batch: DataFrame) -> DataFrame:
    """One price snapshot per observation, time cut to the whole second."""
    return batch.select(
        "source",
        F.col("external_id").cast("string").alias("external_id"),
        "monthly_rent",
        F.date_trunc("second", F.col("collected_at")).alias("collected_at"),
    )


def with_month(snapshots: DataFrame) -> DataFrame:
    return snapshots.select(*SNAPSHOT_COLUMNS, F.date_format("collected_at", "yyyy-MM").alias("month"))


def valid_station(updates: DataFrame) -> Column:
    c = F.col
    return (
        c("id").isNotNull()
        & c("name").isNotNull()
        & c("line_id").isNotNull()
        & c("line_name").isNotNull()
        & c("line_color").isNotNull()
        & c("transport_type").isNotNull()
        & c("transport_type").isin(*TRANSPORT_TYPES)
        & c("location").isNotNull()
        & c("location.lon").isNotNull()
        & c("location.lat").isNotNull()
    )


def station_rejections(updates: DataFrame) -> DataFrame:
    """Update rows that cannot be merged, with the first broken rule."""
    c = F.col
    reason = (
        F.when(c("id").isNull(), "missing id")
        .when(c("name").isNull(), "missing name")
        .when(c("line_id").isNull() | c("line_name").isNull() | c("line_color").isNull(), "missing line")
        .when(c("transport_type").isNull() | ~c("transport_type").isin(*TRANSPORT_TYPES), "bad transport type")
        .otherwise("missing location")
    )
    return updates.filter(~valid_station(updates)).withColumn("reject_reason", reason)


def upsert_stations(stations: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge valid station updates by id; the latest valid row replaces the station."""
    rank = F.struct(
        "updated_at", "name", "line_id", "line_name", "line_color", "transport_type",
        F.col("location.lon").alias("lon"), F.col("location.lat").alias("lat"),
    )
    winners = (
        updates.filter(valid_station(updates))
        .groupBy("id")
        .agg(F.max_by(F.struct(*STATION_COLUMNS), rank).alias("s"))
        .select("s.*")
    )
    kept = stations.select(*STATION_COLUMNS).join(winners.select("id"), "id", "left_anti")
    return kept.unionByName(winners.select(*STATION_COLUMNS))


def source_counts(classified: DataFrame, state: DataFrame) -> DataFrame:
    """Per source: fetched, accepted, rejected, new and touched listings, snapshots."""
    keyed = classified.withColumn(
        "key_id", F.when(F.col(REASON).isNull(), tx.decimal_to_long(F.col("id")).cast("string"))
    )
    per_source = keyed.groupBy("source").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col(REASON).isNull()).alias("accepted"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )
    keys = keyed.filter(F.col("key_id").isNotNull()).select("source", F.col("key_id").alias("external_id")).distinct()
    known = state.select("source", "external_id").join(keys, ["source", "external_id"], "left_semi").distinct()
    flagged = keys.join(known.withColumn("_known", F.lit(True)), ["source", "external_id"], "left")
    per_key = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("touched_listings"),
        F.count_if(F.col("_known").isNull()).alias("new_listings"),
    )
    return (
        per_source.join(per_key, "source", "left")
        .select(
            "source",
            "fetched",
            "accepted",
            "rejected",
            F.coalesce("new_listings", F.lit(0)).cast("long").alias("new_listings"),
            F.coalesce("touched_listings", F.lit(0)).cast("long").alias("touched_listings"),
            F.col("accepted").cast("long").alias("snapshots_added"),
        )
    )


def hourly_report(classified: DataFrame, state: DataFrame, history: DataFrame) -> DataFrame:
    """What each hourly run of a feed brings, in order: ads, new listings, and totals after it.

    ``state`` and ``history`` are the tables before the first run.
    """
    hour = F.date_trunc("hour", "collected_at").alias("run_at")
    runs = classified.groupBy(hour).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col(REASON).isNull()).alias("accepted"),
        F.count_if(F.col(REASON).isNotNull()).alias("rejected"),
    )
    keys = accepted(classified).select("source", tx.decimal_to_long(F.col("id")).cast("string").alias("external_id"), hour)
    firsts = keys.groupBy("source", "external_id").agg(F.min("run_at").alias("run_at"))
    new = firsts.join(state.select("source", "external_id"), ["source", "external_id"], "left_anti")
    new = new.groupBy("run_at").agg(F.count(F.lit(1)).alias("new_listings"))
    so_far = Window.orderBy("run_at")  # one row per hour
    return runs.join(new, "run_at", "left").fillna(0, ["new_listings"]).select(
        "run_at", "fetched", "accepted", "rejected", "new_listings",
        (F.lit(state.count()) + F.sum("new_listings").over(so_far)).cast("long").alias("total_listings"),
        (F.lit(history.count()) + F.sum("accepted").over(so_far)).cast("long").alias("total_snapshots"),
    )


HISTORY_BEHIND = "history behind"


def reconcile(listings: DataFrame, history: DataFrame) -> DataFrame:
    """Compare each listing's current rent with its latest snapshot, by whole seconds.

    One row per listing found in either table. A run updates the listings first and then
    appends to the history, so a run that died in between leaves its listings with the
    status "history behind". The history is reduced to one row per listing, partly before
    the shuffle, so neither repeated snapshots nor a listing with very many matter.
    """
    key = ["source", "external_id"]
    at = F.date_trunc("second", "collected_at")
    last = history.groupBy(*key).agg(F.max(F.struct(at.alias("at"), "monthly_rent")).alias("_last"))
    last = last.select(*key, F.col("_last.monthly_rent").alias("snapshot_rent"), F.col("_last.at").alias("last_snapshot_at"))
    state = listings.select(
        *key, F.col("monthly_rent").alias("listing_rent"), F.date_trunc("second", "last_seen_at").alias("last_seen_at"), F.lit(True).alias("_listed")
    )
    status = (
        F.when(F.col("_listed").isNull(), "no listing")
        .when(F.col("last_snapshot_at").isNull() | (F.col("last_snapshot_at") < F.col("last_seen_at")), HISTORY_BEHIND)
        .when(F.col("last_snapshot_at") > F.col("last_seen_at"), "listing behind")
        .when(~F.col("listing_rent").eqNullSafe(F.col("snapshot_rent")), "rent differs")
        .otherwise("ok")
    )
    return state.join(last, key, "full").select(
        *key, "listing_rent", "last_seen_at", "snapshot_rent", "last_snapshot_at", status.alias("status")
    )


def missing_snapshots(report: DataFrame) -> DataFrame:
    """The snapshots that the history lacks by a report of ``reconcile``; a listing without a rent has none."""
    lacking = report.filter((F.col("status") == HISTORY_BEHIND) & F.col("listing_rent").isNotNull())
    return lacking.select("source", "external_id", F.col("listing_rent").alias("monthly_rent"), F.col("last_seen_at").alias("collected_at"))
