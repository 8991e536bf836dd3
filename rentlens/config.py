"""City constants and job defaults, kept in one frozen place.

All of these are parameters of the operators that use them; the values here
are the defaults for the one city the product was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class CityConfig:
    # City centre (degrees), the origin of every centre distance.
    center_lat: float = 55.753930
    center_lon: float = 37.620795
    # Training outlier box, all bounds inclusive.
    rent_min: int = 15_000
    rent_max: int = 1_500_000
    area_min: float = 10.0
    area_max: float = 400.0
    rooms_min: int = 0
    rooms_max: int = 6
    lat_min: float = 55.0
    lat_max: float = 56.5
    lon_min: float = 36.8
    lon_max: float = 38.5


CITY = CityConfig()

# Mean earth radius used by the spherical (haversine) metric, metres.
EARTH_RADIUS_M = 6_371_000.0
# WGS 84 ellipsoid: semi-major axis (m) and flattening.
WGS84_A = 6_378_137.0
WGS84_F = 1 / 298.257223563

# Station transport types accepted everywhere (case matters).
TRANSPORT_TYPES = ("metro", "mcc", "mcd")

# Feature defaults for missing model inputs.
FEATURE_DEFAULTS = {
    "rooms": 1,
    "area": 45.0,
    "metro_distance_m": 1_000.0,
    "distance_to_center_m": 10_000.0,
    "metro": "unknown",
    "metro_line": "unknown",
    "transport_type": "metro",
}
# Clip range of rooms after imputation.
ROOMS_CLIP = (0, 10)

# Request defaults applied by the scoring API before validation.
REQUEST_DEFAULTS = {"rooms": 1, "area": 45.0, "floor": 5, "floors_total": 16}
# Request bounds: rooms 0..10, 5 < area <= 500, floors 1..100.
REQUEST_ROOMS = (0, 10)
REQUEST_AREA = (5.0, 500.0)
REQUEST_FLOOR = (1, 100)
# Items per scoring call.
BATCH_MIN_ITEMS = 1
BATCH_MAX_ITEMS = 500

# The 19 model features, in the order models are trained on.
NUMERIC_FEATURES = (
    "rooms", "area", "floor", "floors_total", "floor_ratio", "is_first_floor",
    "is_last_floor", "area_per_room", "metro_distance_m", "log_metro_distance",
    "distance_to_center_m", "log_distance_to_center", "latitude", "longitude",
    "has_description", "description_len",
)
CATEGORICAL_FEATURES = ("metro", "metro_line", "transport_type")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
# Features that only legacy models list, with the value they were trained on.
LEGACY_FEATURE_FILL = {"seller_type": "unknown", "source": "feed_a"}

# Market rent bands: (strict upper bound, label); the last band is open.
PRICE_BANDS = (
    (45_000, "1. Эконом (до 45k ₽)"),
    (75_000, "2. Комфорт (45k-75k ₽)"),
    (120_000, "3. Бизнес (75k-120k ₽)"),
    (200_000, "4. Премиум (120k-200k ₽)"),
    (None, "5. Элитная (от 200k ₽)"),
)
LOW_HIGH_EDGE = 50_000
HIGH_RENT_FLOOR = 100_000
HIGH_RENT_TOP = 50

# Service histogram edges: predicted rents (roubles), batch sizes, latency (ms).
RENT_EDGES = (30_000, 50_000, 75_000, 100_000, 150_000, 200_000, 300_000, 500_000, 1_000_000)
BATCH_EDGES = (1, 5, 10, 25, 50, 100, 250, 500)
LATENCY_EDGES_MS = (2, 5, 10, 25, 50, 100, 250, 500, 1000)
# Paths that are probes or scrapes, not calls.
NON_CALL_HANDLERS = ("/metrics", "/health", "/livez", "/readyz")
RELOAD_HANDLER = "/model/reload"

# Prediction publishing.
RENT_ROUNDING_STEP = 500
CURRENCY = "RUB"
MODEL_NAME = "rent_regressor"


@dataclass(frozen=True)
class TrainingParams:
    """Boosting settings of the rent model."""

    max_rounds: int = 2500
    learning_rate: float = 0.04
    depth: int = 7
    patience: int = 150
    seed: int = 42
    max_bins: int = 64
    # Smallest leaf: keeps deep trees from fitting single listings.
    min_instances_per_node: int = 20
    # Refit at the best validation round; False keeps every round fitted.
    keep_best: bool = True
    categorical: tuple = field(default=CATEGORICAL_FEATURES)


# Split shares: test first, then validation, rest train (about 68/12/20).
TEST_SHARE = 0.20
VALIDATION_SHARE = 0.12
SPLIT_SEED = 42
# Minimum usable listings before a retrain may start.
MIN_TRAINING_ROWS = 500
# Relative MAE gain a challenger needs over the champion.
MIN_IMPROVEMENT_RATIO = 0.001
# Listing age limit for training, days; 0 or less disables it.
MAX_AGE_DAYS = 90
