"""Distances between coordinates as Spark column expressions.

Two metrics are used, as in the product's two paths:

* ``sphere``: haversine on a sphere of radius 6,371,000 m (scoring requests);
* ``ellipsoid``: geodesic on the WGS 84 ellipsoid by Vincenty's (1975)
  inverse formula (listings, training data).

Vincenty's iteration is unrolled into a fixed number of projection steps;
each step only refers to the previous one, so Spark keeps the expression small
and inside whole-stage code generation. Each step shrinks the error in the
longitude difference by a factor of about the flattening (1/298), so three
steps are far below a millimetre for any pair that is not nearly antipodal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.config import EARTH_RADIUS_M, WGS84_A, WGS84_F

WGS84_B = WGS84_A * (1 - WGS84_F)
VINCENTY_STEPS = 3


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres on a sphere."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def with_geodesic(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str) -> DataFrame:
    """Add ``out``: WGS 84 geodesic distance in metres (NULL if any input is NULL)."""
    f, a, b = WGS84_F, WGS84_A, WGS84_B
    c = F.col
    p = f"_vy_{out}_"
    df = df.withColumns({
        p + "U1": F.atan(F.lit(1 - f) * F.tan(F.radians(c(lat1)))),
        p + "U2": F.atan(F.lit(1 - f) * F.tan(F.radians(c(lat2)))),
        p + "L": F.radians(c(lon2)) - F.radians(c(lon1)),
    })
    df = df.withColumns({
        p + "sU1": F.sin(c(p + "U1")), p + "cU1": F.cos(c(p + "U1")),
        p + "sU2": F.sin(c(p + "U2")), p + "cU2": F.cos(c(p + "U2")),
        p + "lam": c(p + "L"),
    })
    sU1, cU1, sU2, cU2 = c(p + "sU1"), c(p + "cU1"), c(p + "sU2"), c(p + "cU2")

    def geometry(lam: Column) -> dict:
        s_lam, c_lam = F.sin(lam), F.cos(lam)
        sin_sigma = F.sqrt(F.pow(cU2 * s_lam, 2) + F.pow(cU1 * sU2 - sU1 * cU2 * c_lam, 2))
        cos_sigma = sU1 * sU2 + cU1 * cU2 * c_lam
        return {"ss": sin_sigma, "cs": cos_sigma, "sl": s_lam}

    for _ in range(VINCENTY_STEPS):
        df = df.withColumns({p + k: v for k, v in geometry(c(p + "lam")).items()})
        ss, cs = c(p + "ss"), c(p + "cs")
        df = df.withColumns({
            p + "sig": F.atan2(ss, cs),
            p + "sa": F.when(ss == 0, F.lit(0.0)).otherwise(cU1 * cU2 * c(p + "sl") / ss),
        })
        df = df.withColumn(p + "c2a", F.lit(1.0) - F.pow(c(p + "sa"), 2))
        c2a = c(p + "c2a")
        df = df.withColumn(
            p + "c2sm",
            F.when(c2a == 0, F.lit(0.0)).otherwise(cs - F.lit(2.0) * sU1 * sU2 / c2a),
        )
        cc = F.lit(f / 16) * c2a * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * c2a))
        c2sm = c(p + "c2sm")
        df = df.withColumn(
            p + "lam",
            c(p + "L")
            + (F.lit(1.0) - cc) * F.lit(f) * c(p + "sa")
            * (c(p + "sig") + cc * ss * (c2sm + cc * cs * (F.lit(-1.0) + F.lit(2.0) * c2sm * c2sm))),
        )
    df = df.withColumns({p + k: v for k, v in geometry(c(p + "lam")).items()})
    ss, cs = c(p + "ss"), c(p + "cs")
    df = df.withColumns({
        p + "sig": F.atan2(ss, cs),
        p + "sa": F.when(ss == 0, F.lit(0.0)).otherwise(cU1 * cU2 * c(p + "sl") / ss),
    })
    df = df.withColumn(p + "c2a", F.lit(1.0) - F.pow(c(p + "sa"), 2))
    c2a = c(p + "c2a")
    df = df.withColumn(
        p + "c2sm", F.when(c2a == 0, F.lit(0.0)).otherwise(cs - F.lit(2.0) * sU1 * sU2 / c2a)
    )
    c2sm = c(p + "c2sm")
    u2 = c2a * F.lit((a * a - b * b) / (b * b))
    big_a = F.lit(1.0) + u2 / 16384 * (F.lit(4096.0) + u2 * (F.lit(-768.0) + u2 * (F.lit(320.0) - F.lit(175.0) * u2)))
    big_b = u2 / 1024 * (F.lit(256.0) + u2 * (F.lit(-128.0) + u2 * (F.lit(74.0) - F.lit(47.0) * u2)))
    df = df.withColumns({p + "A": big_a, p + "B": big_b})
    bb = c(p + "B")
    d_sigma = bb * ss * (
        c2sm + bb / 4 * (cs * (F.lit(-1.0) + F.lit(2.0) * c2sm * c2sm)
                         - bb / 6 * c2sm * (F.lit(-3.0) + F.lit(4.0) * ss * ss) * (F.lit(-3.0) + F.lit(4.0) * c2sm * c2sm))
    )
    dist = F.when(ss == 0, F.lit(0.0)).otherwise(F.lit(b) * c(p + "A") * (c(p + "sig") - d_sigma))
    df = df.withColumn(out, dist)
    return df.drop(*[x for x in df.columns if x.startswith(p)])


def with_distance(df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, out: str, metric: str) -> DataFrame:
    """Add ``out`` in metres by the named metric, ``sphere`` or ``ellipsoid``."""
    if metric == "sphere":
        return df.withColumn(out, haversine_m(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2)))
    if metric == "ellipsoid":
        return with_geodesic(df, lat1, lon1, lat2, lon2, out)
    raise ValueError(f"unknown metric {metric!r}")


# Lower bounds used to prove a grid search exact: metres per degree of
# latitude and the polar radius, both slightly under their true minimum.
MIN_M_PER_DEG_LAT = 110_000.0
MIN_RADIUS_M = 6_350_000.0


def block_clearance_m(lat: Column, lon: Column, lat_lo: Column, lat_hi: Column, lon_lo: Column, lon_hi: Column) -> Column:
    """A lower bound of the distance from (lat, lon) to anything outside a lat/lon box."""
    d_lat = F.least(lat - lat_lo, lat_hi - lat) * F.lit(MIN_M_PER_DEG_LAT)
    widest = F.greatest(F.abs(lat_lo), F.abs(lat_hi))
    cos_edge = F.greatest(F.cos(F.radians(F.least(widest, F.lit(90.0)))), F.lit(0.0))
    d_lon_deg = F.least(lon - lon_lo, lon_hi - lon, F.lit(90.0))
    d_lon = F.lit(MIN_RADIUS_M) * F.asin(F.least(cos_edge * F.sin(F.radians(d_lon_deg)), F.lit(1.0)))
    return F.least(d_lat, d_lon)

