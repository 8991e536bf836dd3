import math

import pytest

from rentlens.config import CATEGORICAL_FEATURES, FEATURES
from rentlens.operators import drift
from rentlens.plans import models as model_jobs
from tests.oracle import assert_same


def test_current_champion_matches_sql(spark, sf_mid):
    assert_same(model_jobs.current_champion(spark, sf_mid), sf_mid, model_jobs.CURRENT_CHAMPION_SQL)


ITEM = "struct<rooms:int,area:double,floor:int,floors_total:int,metro:string,metro_distance_m:double," \
       "metro_line:string,transport_type:string,latitude:double,longitude:double," \
       "distance_to_center_m:double,description:string>"


def _calls(spark, lists):
    return spark.createDataFrame(
        [(i, lst) for i, lst in enumerate(lists)], f"batch_id long, apartments array<{ITEM}>"
    )


def _item(**kw):
    base = dict(rooms=1, area=35.0, floor=3, floors_total=9, metro=None, metro_distance_m=None, metro_line=None,
                transport_type=None, latitude=None, longitude=None, distance_to_center_m=None, description=None)
    base.update(kw)
    return base


def test_drift_by_hand(spark):
    def rows(areas, lines):
        texts = {"metro": "x", "transport_type": "metro"}
        base = {f: texts.get(f, "?") if f in CATEGORICAL_FEATURES else 1.0 for f in FEATURES}
        return spark.createDataFrame([{**base, "area": a, "metro_line": m} for a, m in zip(areas, lines)])

    train = rows([float(k) for k in range(1, 12)], ["a"] * 11)  # cuts at 2, 3, .. 10
    assert all(r["psi"] == 0 for r in drift.feature_drift(train, train).collect())
    got = {r["feature"]: r for r in drift.feature_drift(train, rows([2.0, 50.0], ["a", "b"])).collect()}
    assert set(got) == set(FEATURES) and got["rooms"]["psi"] == 0

    def term(p, q):
        p, q = max(p, 1e-4), max(q, 1e-4)
        return (q - p) * math.log(q / p)

    # 1 and 2 share the lowest bin; 2 falls in it, 50 in the highest one.
    assert got["area"]["psi"] == pytest.approx(term(2 / 11, 0.5) + term(1 / 11, 0.5) + 8 * term(1 / 11, 0))
    assert (got["area"]["train_mean"], got["area"]["traffic_mean"]) == (6.0, 26.0)
    assert got["metro_line"]["psi"] == pytest.approx(term(1, 0.5) + term(0, 0.5))
    assert got["metro_line"]["train_mean"] is None
