"""Plain numpy geodesics for checking the Spark expressions."""

import numpy as np

A = 6378137.0
F_ = 1 / 298.257223563
B = A * (1 - F_)


def vincenty(lat1, lon1, lat2, lon2, iters=200):
    lat1, lon1, lat2, lon2 = (np.radians(np.asarray(x, dtype=float)) for x in (lat1, lon1, lat2, lon2))
    U1 = np.arctan((1 - F_) * np.tan(lat1))
    U2 = np.arctan((1 - F_) * np.tan(lat2))
    L = lon2 - lon1
    lam = L.copy() if isinstance(L, np.ndarray) else L
    sU1, cU1, sU2, cU2 = np.sin(U1), np.cos(U1), np.sin(U2), np.cos(U2)
    for _ in range(iters):
        sl, cl = np.sin(lam), np.cos(lam)
        ss = np.sqrt((cU2 * sl) ** 2 + (cU1 * sU2 - sU1 * cU2 * cl) ** 2)
        cs = sU1 * sU2 + cU1 * cU2 * cl
        sig = np.arctan2(ss, cs)
        with np.errstate(invalid="ignore", divide="ignore"):
            sa = np.where(ss == 0, 0.0, cU1 * cU2 * sl / ss)
            c2a = 1 - sa ** 2
            c2sm = np.where(c2a == 0, 0.0, cs - 2 * sU1 * sU2 / c2a)
        C = F_ / 16 * c2a * (4 + F_ * (4 - 3 * c2a))
        lam = L + (1 - C) * F_ * sa * (sig + C * ss * (c2sm + C * cs * (-1 + 2 * c2sm ** 2)))
    u2 = c2a * (A ** 2 - B ** 2) / B ** 2
    AA = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    BB = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = BB * ss * (c2sm + BB / 4 * (cs * (-1 + 2 * c2sm ** 2) - BB / 6 * c2sm * (-3 + 4 * ss ** 2) * (-3 + 4 * c2sm ** 2)))
    return np.where(ss == 0, 0.0, B * AA * (sig - ds))


def haversine(lat1, lon1, lat2, lon2, r=6371000.0):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(np.asarray(lon2) - np.asarray(lon1)) / 2) ** 2
    return 2 * r * np.arcsin(np.sqrt(np.minimum(h, 1.0)))
