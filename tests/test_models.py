import hashlib
import threading

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from rentlens.config import CATEGORICAL_FEATURES, FEATURES, TrainingParams
from rentlens.operators import modeling as mdl
from rentlens.plans import models as jobs

FAST = TrainingParams(max_rounds=30, patience=10)


@pytest.fixture(scope="module")
def matrix(spark, sf_mid):
    return jobs.split_matrix(spark, sf_mid).persist()


def _split_ref(source, external_id, seed=42):
    u = int(hashlib.md5(f"{source}:{external_id}:{seed}".encode()).hexdigest()[:8], 16) / 16 ** 8
    return "test" if u < 0.2 else "validation" if u < 0.32 else "train"


def test_split_follows_key_hash(matrix):
    rows = matrix.select("source", "external_id", "split").collect()
    assert all(r.split == _split_ref(r.source, r.external_id) for r in rows)
    shares = {s: sum(r.split == s for r in rows) / len(rows) for s in ("train", "validation", "test")}
    assert abs(shares["test"] - 0.2) < 0.05 and abs(shares["validation"] - 0.12) < 0.05


def test_rule_metrics_equal_numpy(spark, sf_mid, matrix):
    test = matrix.filter("split = 'test'").select("area", "rooms", "label").toPandas()
    p = 1500.37 * test.area + 2000 * test.rooms
    y = test.label
    got = jobs.regression_metrics(spark, sf_mid).first()
    assert got.n == len(test)
    assert got.mae == pytest.approx(round(np.mean(np.abs(y - p)), 2), abs=0.006)
    assert got.mape == pytest.approx(round(100 * np.mean(np.abs(y - p) / np.abs(y)), 2), abs=0.006)
    assert got.r2 == pytest.approx(1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), abs=6e-5)
    base = jobs.median_baseline(spark, sf_mid).first()
    fit = matrix.filter("split <> 'test'").select("label").toPandas().label
    assert base.baseline == pytest.approx(float(np.median(fit)))
    b_mae = np.mean(np.abs(y - np.median(fit)))
    assert base.baseline_mae == pytest.approx(round(b_mae, 2), abs=0.006)
    h2h = {r.model: r for r in jobs.head_to_head(spark, sf_mid).collect()}
    assert h2h["champion"].mae == got.mae
    other = np.mean(np.abs(y - 1600 * test.area))
    assert h2h["challenger"].mae == pytest.approx(round(other, 2), abs=0.006)
    assert h2h["champion"].mae_diff == pytest.approx(round(got.mae - round(other, 2), 2), abs=1e-6)


@pytest.mark.parametrize("champion,challenger,force,decision", [
    (10_000.0, 9_990.0, False, "ACCEPTED"),
    (10_000.0, 9_991.0, False, "REJECTED"),
    (10_000.0, 9_991.0, True, "ACCEPTED"),
    (None, 50_000.0, False, "ACCEPTED"),
    (0.0, 10.0, False, "REJECTED"),
])
def test_promotion_rule(champion, challenger, force, decision):
    assert jobs.decide(champion, challenger, force)[0] == decision


def test_early_stopping_stops_after_patience():
    trace = [5.0, 4.0, 3.0, 3.5, 3.2, 3.1, 3.0, 3.3]
    assert mdl.stop_point(trace, 3) == (3, 6)
    assert mdl.stop_point(trace, 10) == (3, None)
    assert mdl.best_round([2.0, 1.0, 1.0]) == 2


def test_trained_model_laws(spark, sf_mid, matrix, tmp_path):
    model, _ = jobs.fit_or_load(spark, sf_mid, FAST)
    thirty, _ = jobs.fit_or_load(spark, sf_mid, TrainingParams(max_rounds=30, patience=30, keep_best=False))
    one, _ = jobs.fit_or_load(spark, sf_mid, TrainingParams(max_rounds=1, patience=10))
    test = matrix.filter("split = 'test'")
    mae = mdl.regression_metrics(model.transform(test)).first().mae
    mae_30 = mdl.regression_metrics(thirty.transform(test)).first().mae
    mae_one = mdl.regression_metrics(one.transform(test)).first().mae
    fit = matrix.filter("split <> 'test'").agg(F.percentile("label", 0.5)).first()[0]
    baseline = test.agg(F.avg(F.abs(F.col("label") - F.lit(fit)))).first()[0]
    assert mae < baseline
    assert mae_30 < mae_one
    assert 1 <= model.rounds <= 30
    # The trace has consecutive rounds; the best is followed by the patience or the cap.
    assert len(model.trace) in (min(30, mdl.best_round(model.trace) + 10), 30)
    # Save and load keep the predictions.
    path = str(tmp_path / "m")
    model.save(path)
    again = mdl.FittedModel.load(path)
    a = model.transform(test).select("source", "external_id", "prediction").orderBy("source", "external_id").collect()
    b = again.transform(test).select("source", "external_id", "prediction").orderBy("source", "external_id").collect()
    assert a == b
    # A station the model never saw is still scored.
    unseen = test.limit(3).withColumn("metro", F.lit("Станция, которой нет"))
    assert all(np.isfinite(r.prediction) for r in model.transform(unseen).collect())


def test_importance_laws(spark, sf_mid, matrix):
    model, _ = jobs.fit_or_load(spark, sf_mid, FAST)
    imp = mdl.feature_importance(model, matrix.filter("split = 'test'")).collect()
    assert len(imp) == 19 and {r.feature for r in imp} == set(FEATURES)
    assert all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(100.0, abs=1e-6)
    ranked = sorted(imp, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, 20))
    assert all(a.importance >= b.importance for a, b in zip(ranked, ranked[1:]))


def test_prediction_errors_mean_is_mae(spark, sf_mid):
    errors = jobs.prediction_errors(spark, sf_mid, FAST)
    mean = errors.agg(F.avg("abs_error")).first()[0]
    mae = jobs.train_rent_model(spark, sf_mid, FAST).first().mae
    assert round(mean, 2) == pytest.approx(mae, abs=0.006)


def _rows_on_a_slope(spark, n=400):
    """Flats made up for the test: the rent follows the area."""
    split = F.when(F.col("id") % 5 == 0, "test").when(F.col("id") % 5 == 1, "validation").otherwise("train")
    rows = spark.range(n, numPartitions=40).withColumns({f: F.lit(1.0) for f in FEATURES if f not in CATEGORICAL_FEATURES})
    rows = rows.withColumns({f: F.lit("a") for f in CATEGORICAL_FEATURES}).withColumn("area", 20.0 + F.col("id") * 7 % 97)
    return rows.withColumns({"label": F.col("area") * 1000.0 + F.col("id") % 11, "split": split})


def test_first_trees_equal_a_shorter_fit(spark):
    rows = _rows_on_a_slope(spark)
    long, short = (mdl.fit_rent_model(rows, TrainingParams(max_rounds=n, patience=n, keep_best=False)) for n in (6, 3))
    cut = mdl.first_trees(long.pipeline.stages[-2], 3)
    assert cut.getNumTrees == 3
    long.pipeline.stages[-2] = cut
    assert long.transform(rows).select("id", "prediction").exceptAll(short.transform(rows).select("id", "prediction")).isEmpty()


def test_boosting_runs_once_and_in_few_tasks(spark, monkeypatch):
    parts = []

    class Recorded(GBTRegressor):
        def _fit(self, dataset):
            parts.append(dataset.rdd.getNumPartitions())
            return super()._fit(dataset)

    monkeypatch.setattr(mdl, "GBTRegressor", Recorded)
    monkeypatch.setattr(mdl, "stop_point", lambda trace, patience: (2, 4))  # the best round lies before the last
    model = mdl.fit_rent_model(_rows_on_a_slope(spark), TrainingParams(max_rounds=5, patience=2))
    assert model.rounds == 2 == model.pipeline.stages[-2].getNumTrees
    assert len(parts) == 1 and parts[0] <= spark.sparkContext.defaultParallelism


def test_separate_fits_run_side_by_side(spark):
    both = threading.Barrier(2, timeout=30)
    waits = mdl.side_by_side(spark, [both.wait, both.wait])
    assert sorted(w.result() for w in waits) == [0, 1]
