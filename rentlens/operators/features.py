"""Model features, shared by training and scoring so both build them alike.

Everything is one projection over the input rows (no shuffle). Doubles are
cleared of NaN first, then defaults are filled, then values are clipped, so a
NaN can never slip through a comparison (in Spark NaN sorts above every
number).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.config import CITY, FEATURE_DEFAULTS, FEATURES, LEGACY_FEATURE_FILL, ROOMS_CLIP

KEYS = ("source", "external_id")


def no_nan(c: Column) -> Column:
    """NULL in place of NaN (a missing value either way)."""
    return F.when(~F.isnan(c), c)


def col_or_null(df: DataFrame, name: str, dtype: str) -> Column:
    """A column, or an all-NULL one when the frame lacks it."""
    return F.col(name).cast(dtype) if name in df.columns else F.lit(None).cast(dtype)


def outlier_filter(df: DataFrame) -> Column:
    """True for rows inside the training box; NULL or NaN anywhere drops the row."""
    c = F.col

    def inside(name: str, lo, hi) -> Column:
        v = no_nan(c(name).cast("double"))
        return v.isNotNull() & (v >= F.lit(lo)) & (v <= F.lit(hi))

    return (
        inside("monthly_rent", CITY.rent_min, CITY.rent_max)
        & inside("area", CITY.area_min, CITY.area_max)
        & inside("rooms", CITY.rooms_min, CITY.rooms_max)
        & inside("latitude", CITY.lat_min, CITY.lat_max)
        & inside("longitude", CITY.lon_min, CITY.lon_max)
    )


OUTLIER_COLUMNS = (
    "source", "external_id", "monthly_rent", "rooms", "area", "floor", "floors_total", "latitude",
    "longitude", "metro", "metro_line", "transport_type", "metro_distance_m", "distance_to_center_m",
    "description",
)


def drop_outliers(training: DataFrame) -> DataFrame:
    return training.filter(outlier_filter(training)).select(*OUTLIER_COLUMNS)


def repaired_floors(df: DataFrame) -> tuple[Column, Column]:
    """(floor, floors_total): missing becomes 1; the height is at least the floor."""
    floor = F.coalesce(col_or_null(df, "floor", "int"), F.lit(1))
    total = F.greatest(F.coalesce(col_or_null(df, "floors_total", "int"), F.lit(1)), floor)
    return floor, total


def repair_floors(training: DataFrame) -> DataFrame:
    floor, total = repaired_floors(training)
    return training.select(*KEYS, floor.alias("floor"), total.alias("floors_total"))


def imputed(df: DataFrame) -> dict[str, Column]:
    """Model inputs with defaults filled (NaN counts as missing)."""
    d = FEATURE_DEFAULTS
    lo, hi = ROOMS_CLIP
    rooms = F.coalesce(col_or_null(df, "rooms", "int"), F.lit(d["rooms"]))
    return {
        "rooms": F.least(F.greatest(rooms, F.lit(lo)), F.lit(hi)).cast("int"),
        "area": F.coalesce(no_nan(col_or_null(df, "area", "double")), F.lit(d["area"])),
        "metro_distance_m": F.coalesce(
            no_nan(col_or_null(df, "metro_distance_m", "double")), F.lit(d["metro_distance_m"])
        ),
        "distance_to_center_m": F.coalesce(
            no_nan(col_or_null(df, "distance_to_center_m", "double")), F.lit(d["distance_to_center_m"])
        ),
        "latitude": F.coalesce(no_nan(col_or_null(df, "latitude", "double")), F.lit(CITY.center_lat)),
        "longitude": F.coalesce(no_nan(col_or_null(df, "longitude", "double")), F.lit(CITY.center_lon)),
        "metro": F.coalesce(col_or_null(df, "metro", "string"), F.lit(d["metro"])),
        "metro_line": F.coalesce(col_or_null(df, "metro_line", "string"), F.lit(d["metro_line"])),
        "transport_type": F.coalesce(col_or_null(df, "transport_type", "string"), F.lit(d["transport_type"])),
    }


def impute_features(training: DataFrame) -> DataFrame:
    cols = imputed(training)
    order = ("rooms", "area", "metro_distance_m", "distance_to_center_m", "latitude", "longitude",
             "metro", "metro_line", "transport_type")
    return training.select(*KEYS, *[cols[c].alias(c) for c in order])


def layout(floor: Column, total: Column, rooms: Column, area: Column) -> dict[str, Column]:
    return {
        "floor_ratio": floor.cast("double") / F.greatest(total, F.lit(1)).cast("double"),
        "is_first_floor": (floor == 1).cast("int"),
        "is_last_floor": ((floor == total) & (total > 1)).cast("int"),
        "area_per_room": area / F.greatest(rooms, F.lit(1)).cast("double"),
    }


def layout_features(training: DataFrame) -> DataFrame:
    floor, total = repaired_floors(training)
    imp = imputed(training)
    cols = layout(floor, total, imp["rooms"], imp["area"])
    return training.select(*KEYS, *[cols[c].alias(c) for c in cols])


def log_distance(d: Column) -> Column:
    return F.log1p(F.greatest(d, F.lit(0.0)))


def distance_features(training: DataFrame) -> DataFrame:
    imp = imputed(training)
    return training.select(
        *KEYS,
        imp["metro_distance_m"].alias("metro_distance_m"),
        log_distance(imp["metro_distance_m"]).alias("log_metro_distance"),
        imp["distance_to_center_m"].alias("distance_to_center_m"),
        log_distance(imp["distance_to_center_m"]).alias("log_distance_to_center"),
    )


def description(df: DataFrame) -> dict[str, Column]:
    text = col_or_null(df, "description", "string")
    return {
        "has_description": text.isNotNull().cast("int"),
        "description_len": F.coalesce(F.length(text), F.lit(0)).cast("int"),
    }


def description_features(training: DataFrame) -> DataFrame:
    cols = description(training)
    return training.select(*KEYS, *[cols[c].alias(c) for c in cols])


def feature_columns(df: DataFrame) -> list[Column]:
    """The 19 model features in training order, built from raw inputs."""
    floor, total = repaired_floors(df)
    imp = imputed(df)
    lay = layout(floor, total, imp["rooms"], imp["area"])
    desc = description(df)
    built = {
        "rooms": imp["rooms"],
        "area": imp["area"],
        "floor": floor,
        "floors_total": total,
        **lay,
        "metro_distance_m": imp["metro_distance_m"],
        "log_metro_distance": log_distance(imp["metro_distance_m"]),
        "distance_to_center_m": imp["distance_to_center_m"],
        "log_distance_to_center": log_distance(imp["distance_to_center_m"]),
        "latitude": imp["latitude"],
        "longitude": imp["longitude"],
        **desc,
        "metro": imp["metro"],
        "metro_line": imp["metro_line"],
        "transport_type": imp["transport_type"],
    }
    return [built[name].alias(name) for name in FEATURES]


def feature_matrix(training: DataFrame, keys=KEYS, training_mode: bool = True) -> DataFrame:
    """Keys, the 19 features and, when rents are present, ``label``.

    In training mode outliers are dropped first; scoring keeps every row.
    """
    rows = training.filter(outlier_filter(training)) if training_mode else training
    extra = []
    if "monthly_rent" in rows.columns:
        extra = [F.col("monthly_rent").cast("double").alias("label")]
    return rows.select(*keys, *feature_columns(rows), *extra)


def align_features(matrix: DataFrame, features: list[str] | None, keys=KEYS, key_names=None) -> DataFrame:
    """Reorder to a model's feature list; fill the legacy features, refuse other gaps.

    ``key_names`` renames the key columns (so a ``source`` feature cannot clash
    with the ``source`` key). An empty or missing list leaves the matrix as is.
    """
    key_names = list(key_names or keys)
    renamed = matrix.select(*[F.col(k).alias(n) for k, n in zip(keys, key_names)],
                            *[c for c in matrix.columns if c not in keys and c != "label"])
    if not features:
        return renamed
    present = set(matrix.columns) - set(keys) - {"label"}
    cols = []
    for name in features:
        if name in present:
            cols.append(F.col(name))
        elif name in LEGACY_FEATURE_FILL:
            cols.append(F.lit(LEGACY_FEATURE_FILL[name]).alias(name))
        else:
            raise ValueError(f"feature {name!r} is neither built nor fillable")
    return renamed.select(*key_names, *cols)

