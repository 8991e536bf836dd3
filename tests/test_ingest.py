import pytest
from rentlens.operators import ingest as ing


def _raw(spark, rows):
    cols = ", ".join(f"{f} string" for f in ing.RAW_COLUMNS[:-1]) + ", collected_at timestamp"
    return spark.createDataFrame(rows, cols)


def _ad(id_="1", price="50000", url="http://x/1", rooms="1", ts="2024-01-01 10:00:00", **kw):
    from datetime import datetime

    base = dict(id=id_, url=url, price=price, rooms=rooms, area_m2="40", floor="2", floors_total="9",
                lat="55.7", lng="37.6", address=None, address_user=None, metro_nearest=None,
                metro_nearest_after=None, description=None, published_at=None, source="feed_a",
                collected_at=datetime.fromisoformat(ts))
    base.update(kw)
    return tuple(base[c] for c in ing.RAW_COLUMNS)


def test_reject_order_and_edges(spark):
    rows = [
        _ad(id_=None, price=None), _ad(url=""), _ad(rooms="0"), _ad(price=""), _ad(price="85000.7"),
        _ad(id_="00123"), _ad(address="", address_user="ул. Тестовая, 1"),
    ]
    out = ing.reject_incomplete(_raw(spark, rows)).collect()
    assert [r["reject_reason"] for r in out] == ["missing id", "missing url", None, "bad value", None, None, None]
    obs = ing.observations(_raw(spark, rows)).collect()
    assert [r["external_id"] for r in obs] == [1, 1, 123, 1]
    assert obs[1]["monthly_rent"] == 85000
    assert obs[3]["address"] == "ул. Тестовая, 1"


def _state(spark):
    return spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in [
        ("source", "string"), ("external_id", "string"), ("url", "string"), ("monthly_rent", "bigint"),
        ("rooms", "int"), ("area", "double"), ("floor", "int"), ("floors_total", "int"),
        ("address", "string"), ("location", "struct<lon:double,lat:double>"), ("metro", "string"),
        ("metro_distance_m", "int"), ("seller_type", "string"), ("description", "string"),
        ("published_at", "timestamp"), ("first_seen_at", "timestamp"), ("last_seen_at", "timestamp"),
    ]))


def test_upsert_latest_wins_and_replay_is_harmless(spark):
    batch1 = ing.observations(_raw(spark, [
        _ad(price="50000", ts="2024-01-01 10:00:00"),
        _ad(price="60000", ts="2024-01-01 11:00:00", description="новое"),
        _ad(id_="2", source="feed_b"), _ad(id_="2"),
    ]))
    state1 = ing.upsert_listings(_state(spark), batch1)
    rows = {(r["source"], r["external_id"]): r for r in state1.collect()}
    assert len(rows) == 3
    assert rows[("feed_a", "1")]["monthly_rent"] == 60000
    assert str(rows[("feed_a", "1")]["first_seen_at"]) == "2024-01-01 10:00:00"
    # A later observation with NULL description overwrites; an older replay does not.
    late = ing.observations(_raw(spark, [_ad(price="70000", ts="2024-01-02 10:00:00")]))
    state2 = ing.upsert_listings(state1, late)
    old_replay = ing.observations(_raw(spark, [_ad(price="1000", ts="2024-01-01 09:00:00")]))
    state3 = ing.upsert_listings(state2, old_replay)
    r = {(x["source"], x["external_id"]): x for x in state3.collect()}[("feed_a", "1")]
    assert r["monthly_rent"] == 70000 and r["description"] is None
    assert str(r["first_seen_at"]) == "2024-01-01 09:00:00"
    again = ing.upsert_listings(state2, late)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state2.collect()))
