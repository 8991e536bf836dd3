"""Training always sees the current data, and a promoted model takes effect."""

from __future__ import annotations

import os
import shutil
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from rentlens.config import FEATURES, TrainingParams
from rentlens.plans import models as jobs
from rentlens.plans import training_data

QUICK = TrainingParams(max_rounds=3, patience=3)


def _copy(data_dir: str, target, names=("listings", "metro_stations", "model_runs")) -> str:
    for name in names:
        shutil.copyfile(f"{data_dir}/{name}.parquet", f"{target}/{name}.parquet")
    return str(target)


def test_training_set_follows_a_replaced_table(spark, sf_small, tmp_path):
    folder = _copy(sf_small, tmp_path)
    before = training_data.training_set(spark, folder).count()
    part = f"{tmp_path}/part"
    spark.read.parquet(f"{sf_small}/listings.parquet").where("external_id < '5'").coalesce(1).write.parquet(part)
    (written,) = [f for f in os.listdir(part) if f.endswith(".parquet")]
    os.replace(f"{part}/{written}", f"{folder}/listings.parquet")
    spark.catalog.refreshByPath(folder)
    after = training_data.training_set(spark, folder)
    assert 0 < after.count() < before
    assert after.where("external_id >= '5'").count() == 0


def test_second_retraining_meets_the_first_ones_model(spark, sf_mid):
    registry = jobs.registry_of(spark, sf_mid)
    seed = registry.champion()["version"]
    first = jobs.retrain_and_promote(spark, sf_mid, params=QUICK, registry=registry).first()
    assert (first["decision"], first["champion_mae"], first["version"]) == ("ACCEPTED", None, seed + 1)
    second = jobs.retrain_and_promote(spark, sf_mid, params=QUICK, registry=registry).first()
    assert second["decision"] == "REJECTED"  # the same data and settings give the same model
    assert second["champion_mae"] == second["challenger_mae"] == first["challenger_mae"]
    forced = jobs.retrain_and_promote(spark, sf_mid, force=True, params=QUICK, registry=registry).first()
    assert forced["version"] == seed + 2
    run, _ = jobs.champion_model(spark, sf_mid, QUICK, registry)
    assert run["version"] == seed + 2


def test_champion_without_a_recorded_error(spark, sf_small):
    runs = spark.read.parquet(f"{sf_small}/model_runs.parquet").selectExpr("* except (metrics)", "cast(array() as array<struct<name:string,value:double>>) metrics")
    assert jobs.current_champion_of(runs).first()["mae"] is None


def test_unusable_champions_do_not_stop_retraining(spark, sf_mid, tmp_path):
    registry = jobs.registry_of(spark, sf_mid, root=str(tmp_path))
    jobs.retrain_and_promote(spark, sf_mid, params=QUICK, registry=registry)
    shutil.rmtree(registry.champion()["model_path"])  # a model of this test
    second = jobs.retrain_and_promote(spark, sf_mid, params=QUICK, registry=registry).first()
    assert (second["decision"], second["champion_mae"]) == ("ACCEPTED", None)
    # A champion that was trained on a feature nobody builds any more.
    run = registry.champion()
    odd = registry.recorded().where(F.col("run_id") == run["run_id"]).withColumns({
        "run_id": F.lit("odd"), "version": F.col("version") + 1, "features": F.array(*map(F.lit, [*FEATURES, "view"])),
    })
    odd.coalesce(1).write.mode("append").parquet(f"{registry.root}/runs")
    third = jobs.retrain_and_promote(spark, sf_mid, params=QUICK, registry=registry).first()
    assert (third["decision"], third["champion_mae"], third["version"]) == ("ACCEPTED", None, run["version"] + 2)


def test_successive_retrainings_build_on_each_other(spark, sf_mid):
    registry = jobs.registry_of(spark, sf_mid)
    seed = registry.champion()["version"]
    first, second = jobs.successive_retrainings(spark, sf_mid, params=QUICK, registry=registry).orderBy("as_of").collect()
    assert (first["champion_version"], first["champion_mae"], first["decision"], first["version"]) == (seed, None, "ACCEPTED", seed + 1)
    assert second["champion_version"] == seed + 1 and second["champion_mae"] is not None
    assert second["raw_rows"] >= second["clean_rows"] == second["train_rows"] + second["validation_rows"] + second["test_rows"]
    known = spark.read.parquet(f"{sf_mid}/listings.parquet").where("first_seen_at < '2024-03-25' and last_seen_at >= '2023-12-26' and monthly_rent > 0")
    assert first["raw_rows"] == known.where("location is not null or latitude is not null and longitude is not null").count()
    shares = [x["importance"] for x in first["importances"]]
    assert len(shares) == len(FEATURES) and shares == sorted(shares, reverse=True)
    limited = training_data.training_rows(spark, sf_mid, as_of=datetime(2024, 3, 25), limit=7, known_then=True)
    assert limited.count() == 7
    assert registry.recorded().count() == 2


def test_a_listings_own_rent_does_not_move_its_fair_rent(spark, sf_mid, tmp_path):
    folder = _copy(sf_mid, tmp_path, ("metro_stations",))
    listings = spark.read.parquet(f"{sf_mid}/listings.parquet")
    target = training_data.feature_matrix(spark, sf_mid).orderBy("source", "external_id").first()
    own = (F.col("source") == target["source"]) & (F.col("external_id") == target["external_id"])
    listings.withColumn("monthly_rent", F.when(own, F.lit(1_400_000).cast("long")).otherwise(F.col("monthly_rent"))).coalesce(1).write.parquet(f"{folder}/listings.parquet")
    before, after = (jobs.listing_valuations(spark, path, QUICK).persist() for path in (sf_mid, folder))
    assert before.count() == listings.count()
    (old,), (new,) = before.where(own).collect(), after.where(own).collect()
    assert old["fair_rent_rub"] == new["fair_rent_rub"] and new["gap_rub"] == 1_400_000 - new["fair_rent_rub"]
    odd = before.where("monthly_rent is null or monthly_rent <= 0")
    assert odd.count() and odd.where("gap_rub is not null or gap_pct is not null or fair_rent_rub is null").isEmpty()
    assert before.where("fair_rent_rub % 500 <> 0").isEmpty()


def test_tuning_keeps_the_best_validation_error(spark, sf_mid):
    registry = jobs.registry_of(spark, sf_mid)
    rows = jobs.tune_rent_model(spark, sf_mid, ((1, 0.04, 3), (6, 0.1, 4)), replace(QUICK, patience=6), registry).orderBy("setting").collect()
    assert [r["chosen"] for r in rows] == [r["validation_mae"] == min(x["validation_mae"] for x in rows) for r in rows] == [False, True]
    assert registry.recorded().where("promoted").isEmpty() and registry.recorded().count() == 2
