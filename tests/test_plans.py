"""Physical-plan properties: pushdown, pruning, broadcast, no Python in the hot path."""

import contextlib
import io

import pytest

from rentlens.operators import spatial
from rentlens.operators import training_data as td
from rentlens.plans import market, monitoring
from rentlens.plans import training_data as tdj

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    market.market_overview, market.hourly_quartiles,
    monitoring.latency_quantiles, monitoring.active_model,
])
def test_no_python_in_plan(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert not any(node in plan for node in PYTHON_NODES)


def test_eligibility_filter_reaches_the_scan(spark, sf_small):
    plan = _plan(td.eligible_listings(tdj.scanned(spark, sf_small)))
    assert "PushedFilters: [IsNotNull(monthly_rent), IsNotNull(last_seen_at), GreaterThan(monthly_rent,0)" in plan


def test_market_scan_reads_only_needed_columns(spark, sf_small):
    plan = _plan(market.market_overview(spark, sf_small))
    # Rents and listings are counted apart, each from a scan of its own column.
    assert "ReadSchema: struct<monthly_rent:bigint>" in plan and "ReadSchema: struct<external_id:string>" in plan
    assert plan.count("ReadSchema") == 2


def test_station_grid_join_is_broadcast_equi_join(spark, sf_small):
    located = tdj.scanned(spark, sf_small).filter("latitude IS NOT NULL AND longitude IS NOT NULL")
    st = spatial.station_points(tdj.stations(spark, sf_small))
    probe = located.select("source", "external_id", "latitude", "longitude")
    # One grid level, as the search plans it: a left equi-join on cell ids.
    ci, cj = spatial._cells(probe["latitude"], probe["longitude"], 0.04, 0.06)
    p = probe.withColumns({"_ci": ci, "_cj": cj})
    s_ci, s_cj = spatial._cells(st["s_lat"], st["s_lon"], 0.04, 0.06)
    from pyspark.sql import functions as F

    joined = p.join(F.broadcast(st.withColumns({"_ci": s_ci, "_cj": s_cj})), ["_ci", "_cj"], "left")
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
