"""Declared schemas and column orders of every table the jobs exchange."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_FIELDS = (
    "id", "url", "price", "rooms", "area_m2", "floor", "floors_total", "lat", "lng",
    "address", "address_user", "metro_nearest", "metro_nearest_after", "description",
    "published_at",
)

# The raw feed as landed: every scraped field is nullable text; landing adds
# the source name and the collection time.
RAW_FEED = T.StructType(
    [T.StructField(f, T.StringType()) for f in FEED_FIELDS]
    + [T.StructField("source", T.StringType()), T.StructField("collected_at", T.TimestampType())]
)
RAW_COLUMNS = tuple(f.name for f in RAW_FEED.fields)

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

# One typed observation of one listing in one collection run.
OBSERVATION = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("external_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("monthly_rent", T.LongType()),
    T.StructField("rooms", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("floors_total", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("metro", T.StringType()),
    T.StructField("metro_distance_m", T.IntegerType()),
    T.StructField("seller_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("collected_at", T.TimestampType()),
])
OBSERVATION_COLUMNS = tuple(f.name for f in OBSERVATION.fields)

# Current state of each listing, keyed by (source, external_id).
LISTING_COLUMNS = (
    "source", "external_id", "url", "monthly_rent", "rooms", "area", "floor", "floors_total",
    "address", "location", "metro", "metro_distance_m", "seller_type", "description",
    "published_at", "first_seen_at", "last_seen_at",
)
# Listing attributes an observation overwrites.
LISTING_VALUE_COLUMNS = (
    "url", "monthly_rent", "rooms", "area", "floor", "floors_total", "address", "location",
    "metro", "metro_distance_m", "seller_type", "description", "published_at",
)
# Listings with the point unpacked, as geographic and training jobs read them.
SCAN_COLUMNS = (
    "source", "external_id", "url", "monthly_rent", "rooms", "area", "floor", "floors_total",
    "address", "latitude", "longitude", "metro", "metro_distance_m", "seller_type", "description",
    "published_at", "first_seen_at", "last_seen_at",
)

SNAPSHOT_COLUMNS = ("source", "external_id", "monthly_rent", "collected_at")

STATION_COLUMNS = (
    "id", "name", "line_id", "line_name", "line_color", "transport_type", "location",
)

# One scoring request item.
REQUEST_ITEM = T.StructType([
    T.StructField("rooms", T.IntegerType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("floors_total", T.IntegerType()),
    T.StructField("metro", T.StringType()),
    T.StructField("metro_distance_m", T.DoubleType()),
    T.StructField("metro_line", T.StringType()),
    T.StructField("transport_type", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("distance_to_center_m", T.DoubleType()),
    T.StructField("description", T.StringType()),
])
REQUEST_FIELDS = tuple(f.name for f in REQUEST_ITEM.fields)
