"""Training, evaluation and promotion jobs.

A training job always trains. Jobs that only use a model (importance, errors,
scoring) load the saved fit of exactly the same input files and settings.

The registry records every training run with its model; the champion is the
promoted run with the greatest version.
"""

from __future__ import annotations

import json
import logging
import uuid
from concurrent.futures import Future
from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import __version__
from rentlens.config import FEATURES, MAX_AGE_DAYS, MIN_IMPROVEMENT_RATIO, RENT_ROUNDING_STEP, TrainingParams
from rentlens.operators import features as feat
from rentlens.operators import modeling as mdl
from rentlens.operators import training_data as td
from rentlens.plans.training_data import scanned, stations, training_rows
from rentlens.session import new_run_dir, read_table, table_path, workspace
from rentlens.sources.tables import input_key, read_if_present

log = logging.getLogger(__name__)


def model_store(spark: SparkSession) -> str:
    return f"{workspace(spark)}/models"


def split_matrix(spark: SparkSession, data_dir: str, **window) -> DataFrame:
    """The feature matrix with each row's split; ``window`` is that of ``training_rows``."""
    return mdl.with_split(feat.feature_matrix(training_rows(spark, data_dir, **window)))


def _fit_path(spark: SparkSession, data_dir: str, params: TrainingParams) -> str:
    settings = json.dumps({"params": asdict(params), "format": mdl.FIT_FORMAT, "code": __version__}, sort_keys=True, default=str)
    key = input_key(spark, [table_path(data_dir, name) for name in ("listings", "metro_stations")], settings)
    return f"{model_store(spark)}/fits/{key}"


def fit(
    spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams(), matrix: DataFrame | None = None, **window,
) -> tuple[mdl.FittedModel, str]:
    """Train a model on the data as it is now and save it; ``window`` is that of ``training_rows``.

    A caller that needs the split matrix too gives it as ``matrix``, so that it is built once.
    """
    rows = split_matrix(spark, data_dir, **window).persist() if matrix is None else matrix
    model = mdl.fit_rent_model(rows, params)
    if matrix is None:
        rows.unpersist()
    path = f"{model_store(spark)}/trained/{uuid.uuid4().hex}"
    model.save(path, spark)
    if not window:
        model.save(_fit_path(spark, data_dir, params), spark)
    return model, path


def fit_or_load(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams()) -> tuple[mdl.FittedModel, str]:
    """The saved model of exactly these files and settings, training it if there is none.

    For jobs that only use a model; a training job always trains.
    """
    path = _fit_path(spark, data_dir, params)
    if read_if_present(lambda: spark.read.text(f"{path}/meta")) is None:
        return fit(spark, data_dir, params)
    return mdl.FittedModel.load(path, spark), path


def test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_matrix(spark, data_dir).filter(F.col("split") == "test")


def split_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_matrix(spark, data_dir).select("source", "external_id", "split")


def train_rent_model(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    """Fit the rent model, save it, and report split sizes, rounds and test metrics."""
    matrix = split_matrix(spark, data_dir).persist()
    model, path = fit(spark, data_dir, params, matrix)
    counts = {r["split"]: r["count"] for r in matrix.groupBy("split").count().collect()}
    metrics = mdl.regression_metrics(model.transform(matrix.filter(F.col("split") == "test"))).first()
    matrix.unpersist()
    row = (
        counts.get("train", 0), counts.get("validation", 0), counts.get("test", 0), model.rounds,
        metrics["mae"], metrics["mape"], metrics["r2"], path,
    )
    return spark.createDataFrame(
        [row],
        "train_rows bigint, validation_rows bigint, test_rows bigint, rounds_used int, mae double, "
        "mape double, r2 double, model_path string",
    )


def early_stopping_rounds(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    """Validation MAE after every boosting round, with the best round marked."""
    model, _ = fit_or_load(spark, data_dir, params)
    trace = model.trace
    best = mdl.best_round(trace) if trace else None
    rows = [(i + 1, float(v), i + 1 == best) for i, v in enumerate(trace)]
    return spark.createDataFrame(rows, "round int, validation_mae double, is_best boolean")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics of the rule-of-thumb price (area and rooms)."""
    scored = mdl.RULE_OF_THUMB.transform(test_rows(spark, data_dir))
    return mdl.regression_metrics(scored)


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median-rent baseline and the rule of thumb's gain over it."""
    matrix = split_matrix(spark, data_dir)
    scored = mdl.RULE_OF_THUMB.transform(matrix.filter(F.col("split") == "test"))
    return mdl.median_baseline(matrix, scored)


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule of thumb (as champion) against the per-metre rule (as challenger)."""
    test = test_rows(spark, data_dir)
    champion = mdl.RULE_OF_THUMB.transform(test)
    challenger = mdl.AREA_RULE.transform(test)
    return mdl.head_to_head(champion, challenger)


def feature_importance(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    model, _ = fit_or_load(spark, data_dir, params)
    return mdl.feature_importance(model, test_rows(spark, data_dir))


def prediction_errors(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams()) -> DataFrame:
    """Prediction, actual rent and absolute error for every test listing."""
    model, _ = fit_or_load(spark, data_dir, params)
    scored = model.transform(test_rows(spark, data_dir))
    return scored.select(
        "source",
        "external_id",
        F.col(mdl.PREDICTION).cast("double").alias("predicted"),
        F.col(mdl.LABEL).alias("actual"),
        F.abs(F.col(mdl.PREDICTION) - F.col(mdl.LABEL)).alias("abs_error"),
    )


# ---------------------------------------------------------------- champion


def champion_row(runs: DataFrame):
    """The promoted run with the greatest version (ties: latest, then greatest id)."""
    return current_champion_of(runs).first()


def current_champion_of(runs: DataFrame) -> DataFrame:
    mae = F.try_element_at(F.filter("metrics", lambda m: m["name"] == "mae"), F.lit(1))["value"]
    candidates = runs.filter(F.col("promoted") & F.col("version").isNotNull())
    return (
        candidates.select(
            "run_id", "version", "finished_at", "model_path", mae.alias("mae"), "features", "metrics"
        )
        .orderBy(F.desc("version"), F.desc("finished_at"), F.desc("run_id"))
        .limit(1)
    )


def current_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_champion_of(read_table(spark, data_dir, "model_runs")).drop("metrics")


class ModelRegistry:
    """Training runs and their models: a table of earlier runs, and the runs recorded since.

    Recorded runs and their models live under ``root``, a fresh folder by default. Give
    the same ``root`` to the nightly retraining and to scoring, and a promoted model is
    the next run's champion and the one that scores.
    """

    def __init__(self, spark: SparkSession, earlier: DataFrame, root: str | None = None):
        self.spark = spark
        self.earlier = earlier
        self.root = root or new_run_dir(spark, "registry")

    def recorded(self) -> DataFrame | None:
        return read_if_present(lambda: self.spark.read.schema(self.earlier.schema).parquet(f"{self.root}/runs"))

    def runs(self) -> DataFrame:
        new = self.recorded()
        return self.earlier if new is None else self.earlier.unionByName(new)

    def champion(self):
        """The champion's run, or None."""
        return champion_row(self.runs())

    def owns(self, run) -> bool:
        """Whether the run was recorded here, and so has its model here."""
        new = self.recorded()
        return new is not None and not new.filter(F.col("run_id") == run["run_id"]).isEmpty()

    def load(self, run) -> mdl.FittedModel:
        return mdl.FittedModel.load(run["model_path"], self.spark)

    def record(self, model: mdl.FittedModel, promoted: bool, reason: str, params: TrainingParams, metrics: dict) -> tuple[str, int | None]:
        """Save a run and its model; a promoted one gets the next version. Returns run id and version."""
        run_id = mdl.new_run_id()
        path = f"{self.root}/models/{run_id}"
        model.save(path, self.spark)
        version = int(self.runs().agg(F.max("version")).first()[0] or 0) + 1 if promoted else None
        row = {
            "run_id": run_id, "finished_at": datetime.now(timezone.utc), "version": version, "promoted": promoted,
            "reason": reason, "model_path": path, "features": list(FEATURES),
            "params": [(k, str(v)) for k, v in asdict(params).items()],
            "metrics": [(k, float(v)) for k, v in metrics.items() if v is not None],
        }
        rows = self.spark.createDataFrame([tuple(row[c] for c in self.earlier.columns)], self.earlier.schema)
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/runs")
        return run_id, version


def registry_of(spark: SparkSession, data_dir: str, root: str | None = None) -> ModelRegistry:
    """The registry that continues the ``model_runs`` table."""
    return ModelRegistry(spark, read_table(spark, data_dir, "model_runs"), root)


def champion_model(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams(), registry: ModelRegistry | None = None):
    """(champion run row, its fitted model).

    The ``model_runs`` table names models that are not among the tables: for a champion
    from there, the model fitted on this data stands in. A model recorded in the registry
    is loaded, and a failure to load it is raised.
    """
    registry = registry or registry_of(spark, data_dir)
    row = registry.champion()
    if row is None:
        raise ValueError("no promoted model run")
    return row, load_champion(spark, data_dir, row, params, registry)


def load_champion(spark: SparkSession, data_dir: str, row, params: TrainingParams, registry: ModelRegistry) -> mdl.FittedModel:
    return registry.load(row) if registry.owns(row) else fit_or_load(spark, data_dir, params)[0]


def initial_training(
    spark: SparkSession, data_dir: str, promote: bool = True, params: TrainingParams = TrainingParams(),
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Train the first model, record the run and make it champion unless told not to."""
    registry = registry or registry_of(spark, data_dir)
    matrix = split_matrix(spark, data_dir).persist()
    model, _ = fit(spark, data_dir, params, matrix)
    test = model.transform(matrix.filter(F.col("split") == "test"))
    m = mdl.regression_metrics(test).first()
    b = mdl.median_baseline(matrix, test).first()
    matrix.unpersist()
    reason = "initial model" + (" promoted to champion" if promote else "")
    metrics = {"mae": m["mae"], "mape": m["mape"], "r2": m["r2"], "baseline_mae": b["baseline_mae"]}
    run_id, version = registry.record(model, promote, reason, params, metrics)
    return spark.createDataFrame(
        [(run_id, version, promote, m["mae"], m["mape"], m["r2"], b["baseline_mae"], b["improvement_pct"])],
        "run_id string, version int, promoted boolean, mae double, mape double, r2 double, "
        "baseline_mae double, improvement_pct double",
    )


def decide(champion_mae: float | None, challenger_mae: float, force: bool,
           min_ratio: float = MIN_IMPROVEMENT_RATIO) -> tuple[str, str, float | None]:
    """Promotion rule on 2-decimal MAEs: (decision, reason, improvement ratio)."""
    if champion_mae is None:
        return "ACCEPTED", "No usable champion; the challenger becomes champion.", None
    ratio = round((champion_mae - challenger_mae) / champion_mae, 5) if champion_mae != 0 else None
    if force:
        return "ACCEPTED", "Promotion forced.", ratio
    if ratio is not None and ratio >= min_ratio:
        return "ACCEPTED", f"Challenger improved MAE from {champion_mae:.2f} to {challenger_mae:.2f}.", ratio
    return "REJECTED", f"Challenger did not beat the threshold: {champion_mae:.2f} vs {challenger_mae:.2f}.", ratio


def _champion_metrics(registry: ModelRegistry, run, test: DataFrame):
    """The champion's metrics on the test rows, or None if its model cannot be loaded, aligned or scored."""
    if run is None or not registry.owns(run):
        return None
    try:
        keys = ("source", "external_id", "label")
        aligned = feat.align_features(test, list(run["features"] or []), keys, ("key_source", "key_id", "label"))
        return mdl.regression_metrics(registry.load(run).transform(aligned)).first()
    except Exception as err:  # whatever is wrong with an old model must not stop the new one
        log.warning("the model of champion %s cannot be used: %s", run["version"], err)
        return None


@dataclass
class Challenger:
    """A newly trained model, with the rows it was trained on and their counts."""

    model: mdl.FittedModel
    matrix: DataFrame
    rows: dict[str, int]


def train_challenger(spark: SparkSession, data_dir: str, params: TrainingParams, champion=None, **window) -> Challenger:
    """Gate on readiness and train; ``window`` is that of ``training_rows``. The matrix stays in memory for the caller."""
    listings = read_table(spark, data_dir, "listings")
    if window.get("known_then"):
        listings = listings.filter(F.col("first_seen_at") < F.lit(window["as_of"]))
    ready = td.training_readiness(listings).first()
    if not ready["ready"]:
        raise RuntimeError(f"not enough usable listings to retrain: {ready['valid_samples']}")

    training = training_rows(spark, data_dir, **window).persist()
    matrix = mdl.with_split(feat.feature_matrix(training)).persist()
    rows = {"raw_rows": training.count(), "clean_rows": matrix.count()}
    counts = {r["split"]: r["count"] for r in matrix.groupBy("split").count().collect()}
    rows |= {f"{split}_rows": counts.get(split, 0) for split in ("train", "validation", "test")}
    training.unpersist()
    expected = next((int(m["value"]) for m in (champion["metrics"] or []) if m["name"] == "rounds"), None) if champion else None
    return Challenger(mdl.fit_rent_model(matrix, params, expected), matrix, rows)


def retrain(
    spark: SparkSession, data_dir: str, force: bool = False, params: TrainingParams = TrainingParams(),
    registry: ModelRegistry | None = None, min_improvement: float = MIN_IMPROVEMENT_RATIO, explain: bool = False,
    trained: Future | None = None, **window,
) -> dict:
    """Train a challenger, compare it with the champion, record the run; returns its full record.

    ``window`` is that of ``training_rows``. With ``explain`` the record has the
    challenger's feature importances, highest first. ``trained`` is the challenger
    if its training has already been started.
    """
    registry = registry or registry_of(spark, data_dir)
    champion = registry.champion()
    trained = trained.result() if trained else train_challenger(spark, data_dir, params, champion, **window)
    challenger, matrix, rows = trained.model, trained.matrix, trained.rows
    test = matrix.filter(F.col("split") == "test")
    scored = challenger.transform(test)
    own = mdl.regression_metrics(scored).first()
    baseline = mdl.median_baseline(matrix, scored).first()["baseline_mae"]
    theirs = _champion_metrics(registry, champion, test)
    theirs = {f"champion_{k}": theirs[k] if theirs else None for k in ("mae", "mape", "r2")}
    important = mdl.feature_importance(challenger, test).orderBy("rank").collect() if explain else []
    matrix.unpersist()

    decision, reason, ratio = decide(theirs["champion_mae"], own["mae"], force, min_improvement)
    figures = {"mae": own["mae"], "mape": own["mape"], "r2": own["r2"], "baseline_mae": baseline, **theirs, "improvement_ratio": ratio}
    importances = [(r["feature"], r["importance"]) for r in important]
    metrics = {**figures, **rows, "rounds": challenger.rounds, **{f"importance_{f}": v for f, v in importances}}
    run_id, version = registry.record(challenger, decision == "ACCEPTED", reason, params, metrics)
    return {
        "run_id": run_id, "champion_version": champion["version"] if champion else None, "decision": decision,
        "reason": reason, "version": version, "importances": importances, **rows, **figures,
    }


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    force: bool = False,
    params: TrainingParams = TrainingParams(),
    registry: ModelRegistry | None = None,
    min_improvement: float = MIN_IMPROVEMENT_RATIO,
    **window,
) -> DataFrame:
    """Nightly retraining: gate, train a challenger, compare with the champion, promote or not.

    ``window`` (``as_of``, ``max_age_days``, ``limit``) says which listings to train on. A
    champion whose model cannot be loaded or used is no match, and is replaced.
    """
    run = retrain(spark, data_dir, force, params, registry, min_improvement, **window)
    schema = (
        "run_id string, decision string, reason string, mae double, champion_mae double, "
        "improvement_ratio double, version int"
    )
    return _as_rows(spark, [run], schema).withColumnRenamed("mae", "challenger_mae")


def _as_rows(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    names = spark.createDataFrame([], schema).columns
    return spark.createDataFrame([tuple(r[c] for c in names) for r in records], schema)


def successive_retrainings(
    spark: SparkSession,
    data_dir: str,
    dates: tuple[datetime, ...] = (datetime(2024, 3, 25), datetime(2024, 4, 1)),
    max_age_days: int = MAX_AGE_DAYS,
    limit: int = 0,
    min_improvement: float = MIN_IMPROVEMENT_RATIO,
    force: bool = False,
    params: TrainingParams = TrainingParams(),
    registry: ModelRegistry | None = None,
) -> DataFrame:
    """Retrain as on each date in turn, with the listings known then, against the champion left by the run before.

    Training needs no champion, so the models train side by side; they are compared and recorded in turn.
    """
    registry = registry or registry_of(spark, data_dir)
    champion = registry.champion()
    windows = [{"as_of": date, "max_age_days": max_age_days, "limit": limit, "known_then": True} for date in dates]
    fits = mdl.side_by_side(spark, [partial(train_challenger, spark, data_dir, params, champion, **window) for window in windows])
    records = []
    for date, trained in zip(dates, fits):
        run = retrain(spark, data_dir, force, params, registry, min_improvement, explain=True, trained=trained)
        records.append({"as_of": date, **run})
    return _as_rows(spark, records, (
        "as_of timestamp, run_id string, raw_rows bigint, clean_rows bigint, train_rows bigint, validation_rows bigint, "
        "test_rows bigint, champion_version int, mae double, mape double, r2 double, baseline_mae double, champion_mae double, "
        "champion_mape double, champion_r2 double, improvement_ratio double, decision string, reason string, version int, "
        "importances array<struct<feature:string,importance:double>>"
    ))


def listing_valuations(spark: SparkSession, data_dir: str, params: TrainingParams = TrainingParams(), folds: int = 2) -> DataFrame:
    """Every listing's asking rent beside the rent that the model expects for it.

    A listing's own rent must not speak for itself. Listings are dealt into folds, and each
    fold is valued by a model that saw none of it, neither in fitting nor in early stopping.
    """
    keys = ["source", "external_id"]
    matrix = split_matrix(spark, data_dir).withColumn("_fold", mdl.fold_of(folds)).persist()
    # Test rows would be left out of every fit; here the folds are held out instead.
    matrix = matrix.withColumn("split", F.when(F.col("split") == "validation", "validation").otherwise("train"))
    listings = td.with_location_features(scanned(spark, data_dir), stations(spark, data_dir))
    rows = listings.select(*keys, "monthly_rent", mdl.fold_of(folds).alias("_fold"), *feat.feature_columns(listings)).persist()
    fits = [partial(mdl.fit_rent_model, matrix.filter(F.col("_fold") != fold), params) for fold in range(folds)]
    valued = None
    for fold, fitted in enumerate(mdl.side_by_side(spark, fits)):
        part = fitted.result().transform(rows.filter(F.col("_fold") == fold)).select(*keys, "monthly_rent", mdl.PREDICTION)
        valued = part if valued is None else valued.unionByName(part)
    step = float(RENT_ROUNDING_STEP)
    fair = (F.bround(F.col(mdl.PREDICTION) / step, 0) * step).cast("long")
    gap = F.when(F.col("monthly_rent") > 0, F.col("monthly_rent") - F.col("fair_rent_rub"))
    return valued.withColumn("fair_rent_rub", fair).select(
        *keys, "monthly_rent", "fair_rent_rub", gap.alias("gap_rub"),
        F.when(F.col("fair_rent_rub") != 0, F.lit(100.0) * gap / F.col("fair_rent_rub")).alias("gap_pct"),
    )


def tune_rent_model(
    spark: SparkSession, data_dir: str, settings: tuple[tuple[int, float, int], ...] = ((2500, 0.04, 7), (3000, 0.03, 7)),
    params: TrainingParams = TrainingParams(), registry: ModelRegistry | None = None,
) -> DataFrame:
    """Train under several (rounds at most, learning rate, depth), and keep the model with the least validation error.

    The test rows take no part in the choice. Every setting is recorded as a run of its own,
    none of them promoted.
    """
    registry = registry or registry_of(spark, data_dir)
    matrix = split_matrix(spark, data_dir).persist()
    records, models = [], []
    owns = [replace(params, max_rounds=max_rounds, learning_rate=rate, depth=depth) for max_rounds, rate, depth in settings]
    fits = mdl.side_by_side(spark, [partial(mdl.fit_rent_model, matrix, own) for own in owns])
    for number, ((max_rounds, rate, depth), own, fitted) in enumerate(zip(settings, owns, fits), 1):
        model = fitted.result()
        metrics = mdl.regression_metrics(model.transform(matrix.filter(F.col("split") == "test"))).first()
        validation = model.transform(matrix.filter(F.col("split") == "validation"))
        error = validation.agg(F.avg(F.abs(F.col(mdl.LABEL) - F.col(mdl.PREDICTION)))).first()[0]
        records.append({
            "setting": number, "max_rounds": max_rounds, "learning_rate": rate, "depth": depth, "rounds_used": model.rounds,
            "validation_mae": error, "mae": metrics["mae"], "mape": metrics["mape"], "r2": metrics["r2"],
        })
        models.append((model, own))
    matrix.unpersist()
    best = min(range(len(records)), key=lambda k: (records[k]["validation_mae"], k))
    for number, (record, (model, own)) in enumerate(zip(records, models)):
        record["chosen"] = number == best
        figures = {k: record[k] for k in ("validation_mae", "mae", "mape", "r2")} | {"rounds": model.rounds}
        registry.record(model, False, f"Setting {number + 1} of {len(records)}{', chosen' if number == best else ''}.", own, figures)
    return _as_rows(spark, records, (
        "setting int, max_rounds int, learning_rate double, depth int, rounds_used int, validation_mae double, "
        "mae double, mape double, r2 double, chosen boolean"
    ))


CURRENT_CHAMPION_SQL = """
SELECT run_id, version, finished_at, model_path,
       list_filter(metrics, lambda m: m.name = 'mae')[1].value AS mae,
       features
FROM model_runs
WHERE promoted AND version IS NOT NULL
ORDER BY version DESC, finished_at DESC, run_id DESC
LIMIT 1
"""
