"""Rent models: split, fit, evaluate, compare, explain.

The model is an MLlib ``PipelineModel``: string indexing and a smoothed
target encoding of the three categorical features (fitted on the train split
only), a vector of the 19 features, gradient-boosted trees with absolute-error
loss, and a final projection that turns the scaled output back into roubles.

Absolute-error boosting moves each prediction by at most the learning rate per
round, so the trees are fitted on a scaled label: (rent - train median) / s,
with s a multiple of the mean absolute deviation. The scaling is a stage of
the saved pipeline, so a loaded model predicts roubles directly.

Early stopping follows validation MAE round by round from
``evaluateEachIteration`` (one pass over the validation rows for all rounds);
fits grow until the best round is followed by ``patience`` rounds, and the
kept model has the trees up to the best round.

A round is a chain of small jobs, one for each level of its tree, so a fit mostly
waits. Fits that do not need each other therefore run side by side.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.config import (
    CATEGORICAL_FEATURES,
    FEATURES,
    NUMERIC_FEATURES,
    SPLIT_SEED,
    TEST_SHARE,
    VALIDATION_SHARE,
    TrainingParams,
)

LABEL = "label"
PREDICTION = "prediction"
SCALED = "_y"
# Label scale: this many mean absolute deviations make one unit.
SCALE_MADS = 3.0
# First fit length when searching for the best round count.
FIRST_FIT_ROUNDS = 200
TARGET_SMOOTHING = 20.0
# Rows that a task can take at each level in little more time than it takes to start.
ROWS_PER_TASK = 100_000
# Fits that run side by side; each keeps its own rows in memory.
FITS_AT_ONCE = 4
# Identifies how fits are made, so stored fits from other settings are not reused.
FIT_FORMAT = f"gbt-absolute/scale={SCALE_MADS}/first={FIRST_FIT_ROUNDS}/smoothing={TARGET_SMOOTHING}"


def split_of(keys: list[str] = ("source", "external_id"), seed: int = SPLIT_SEED) -> Column:
    """'test', 'validation' or 'train' from an MD5 of the key and seed.

    u = first 8 hex digits of md5('source:external_id:seed') / 16^8; test below
    0.20, validation below 0.32. A listing never changes split as data grows.
    """
    text = F.concat_ws(":", *[F.col(k).cast("string") for k in keys], F.lit(str(seed)))
    u = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / float(16 ** 8)
    return (
        F.when(u < TEST_SHARE, F.lit("test"))
        .when(u < TEST_SHARE + VALIDATION_SHARE, F.lit("validation"))
        .otherwise(F.lit("train"))
    )


def with_split(matrix: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return matrix.withColumn("split", split_of(["source", "external_id"], seed))


def fold_of(folds: int, keys: list[str] = ("source", "external_id")) -> Column:
    """A listing's fold, 0 to folds - 1, by a hash of its key that is independent of the split."""
    return F.pmod(F.xxhash64(*keys, F.lit("fold")), F.lit(folds)).cast("int")


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """n, MAE (2 dp), MAPE in percent (2 dp) and R^2 (4 dp) in one pass."""
    y, p = F.col(label), F.col(prediction)
    err = F.abs(y - p)
    sums = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        F.avg(err / F.abs(y)).alias("ape"),
        F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(y).alias("sy"),
        F.sum(y * y).alias("syy"),
    )
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return sums.select(
        F.col("n").cast("long").alias("n"),
        F.bround("mae", 2).alias("mae"),
        F.bround(F.col("ape") * 100, 2).alias("mape"),
        F.bround(F.lit(1.0) - F.col("sse") / sst, 4).alias("r2"),
    )


class LinearRentRule:
    """A fixed linear pricing rule, scored and evaluated like a fitted model.

    Useful as a transparent benchmark (a rule of thumb per square metre and
    room) and to check the evaluation path without training anything.
    """

    def __init__(self, coefficients: dict[str, float], intercept: float = 0.0, features=FEATURES):
        self.coefficients = dict(coefficients)
        self.intercept = intercept
        self.features = list(features)

    def transform(self, df: DataFrame, out: str = PREDICTION) -> DataFrame:
        expr = F.lit(float(self.intercept))
        for name, coef in self.coefficients.items():
            expr = expr + F.lit(float(coef)) * F.col(name).cast("double")
        return df.withColumn(out, expr)


# Rule of thumb: 1,500.37 roubles per square metre plus 2,000 per room.
RULE_OF_THUMB = LinearRentRule({"area": 1500.37, "rooms": 2000.0})
# A simpler rule: 1,600 roubles per square metre.
AREA_RULE = LinearRentRule({"area": 1600.0})


def median_baseline(split_matrix: DataFrame, model_scored_test: DataFrame) -> DataFrame:
    """Baseline = exact median label of train+validation; its test MAE and the model's gain."""
    fit_rows = split_matrix.filter(F.col("split") != "test")
    baseline = fit_rows.agg(F.percentile(LABEL, 0.5)).first()[0]
    agg = model_scored_test.agg(
        F.avg(F.abs(F.col(LABEL) - F.lit(baseline))).alias("b_mae"),
        F.avg(F.abs(F.col(LABEL) - F.col(PREDICTION))).alias("m_mae"),
    )
    return agg.select(
        F.lit(baseline).cast("double").alias("baseline"),
        F.bround("b_mae", 2).alias("baseline_mae"),
        F.bround(F.lit(100.0) * (F.col("b_mae") - F.col("m_mae")) / F.col("b_mae"), 2).alias("improvement_pct"),
    )


def head_to_head(champion_scored: DataFrame, challenger_scored: DataFrame) -> DataFrame:
    """Both models' metrics on the same rows, MAE difference and improvement ratio.

    The difference and ratio use the 2-decimal MAEs; the ratio has 5 decimals.
    """
    champ = regression_metrics(champion_scored).first()
    chall = regression_metrics(challenger_scored).first()
    diff = None
    if champ["mae"] is not None and chall["mae"] is not None:
        diff = round(champ["mae"] - chall["mae"], 2)
    spark = champion_scored.sparkSession
    rows = [
        ("champion", champ["mae"], champ["mape"], champ["r2"], diff),
        ("challenger", chall["mae"], chall["mape"], chall["r2"], diff),
    ]
    df = spark.createDataFrame(rows, "model string, mae double, mape double, r2 double, mae_diff double")
    ratio = F.when(F.lit(champ["mae"]).cast("double") != 0, F.bround(F.col("mae_diff") / F.lit(champ["mae"]), 5))
    return df.withColumn("improvement_ratio", ratio)


# ---------------------------------------------------------------- training


def _session() -> SparkSession:
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


@dataclass
class FittedModel:
    pipeline: PipelineModel
    features: list[str]
    rounds: int
    median: float
    scale: float
    trace: list[float] = field(default_factory=list)

    def transform(self, df: DataFrame) -> DataFrame:
        out = self.pipeline.transform(df)
        return out.drop(*[c for c in out.columns if c.startswith("_f_")])

    def save(self, path: str, spark: SparkSession | None = None) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        spark = spark or _session()
        meta = json.dumps({
            "features": self.features, "rounds": self.rounds, "median": self.median,
            "scale": self.scale, "trace": self.trace,
        })
        spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, path: str, spark: SparkSession | None = None) -> "FittedModel":
        spark = spark or _session()
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return cls(PipelineModel.load(f"{path}/pipeline"), meta["features"], meta["rounds"],
                   meta["median"], meta["scale"], meta.get("trace", []))


def _preparation(params: TrainingParams) -> Pipeline:
    cats = list(params.categorical)
    idx = StringIndexer(inputCols=cats, outputCols=[f"_f_{c}_i" for c in cats], handleInvalid="keep")
    enc = TargetEncoder(
        inputCols=[f"_f_{c}_i" for c in cats], outputCols=[f"_f_{c}_te" for c in cats], labelCol=SCALED,
        targetType="continuous", handleInvalid="keep", smoothing=TARGET_SMOOTHING,
    )
    # The encoder tags its output as nominal; adding 0 makes it plain numeric
    # so the trees treat it as continuous.
    numeric = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"_f_{c}_te + 0D AS _f_{c}_n" for c in cats) + " FROM __THIS__")
    vec = VectorAssembler(
        inputCols=list(NUMERIC_FEATURES) + [f"_f_{c}_n" for c in cats], outputCol="_f_vec", handleInvalid="keep"
    )
    return Pipeline(stages=[idx, enc, numeric, vec])


def _gbt(params: TrainingParams, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="_f_vec", labelCol=SCALED, predictionCol="_f_raw", lossType="absolute",
        maxIter=rounds, stepSize=params.learning_rate, maxDepth=params.depth, maxBins=params.max_bins,
        seed=params.seed, minInstancesPerNode=params.min_instances_per_node,
    )


def first_trees(model: GBTRegressionModel, rounds: int) -> GBTRegressionModel:
    """The model after its first ``rounds`` rounds; later trees never change earlier ones."""
    java = model._java_obj
    shorter = _session()._jvm.org.apache.spark.ml.regression.GBTRegressionModel
    return model._copyValues(GBTRegressionModel(shorter(java.uid(), java.trees()[:rounds], java.treeWeights()[:rounds])))


def _in_few_parts(rows: DataFrame, count: int) -> DataFrame:
    """No more partitions than task slots, unless there are very many rows: every tree level runs a task on each."""
    parts = max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // ROWS_PER_TASK))
    return rows.coalesce(parts)


def side_by_side(spark: SparkSession, fits: list[Callable]) -> list[Future]:
    """Start functions that each fit a model, some at a time; their results come as futures, in order."""
    with_session = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(FITS_AT_ONCE)
    started = [pool.submit(with_session(fit)) for fit in fits]
    pool.shutdown(wait=False)
    return started


def _unscale(median: float, scale: float) -> SQLTransformer:
    return SQLTransformer(
        statement=f"SELECT *, _f_raw * {scale!r}D + {median!r}D AS {PREDICTION} FROM __THIS__"
    )


def best_round(trace: list[float]) -> int:
    """1-based round with the lowest error, earliest on ties."""
    best = min(range(len(trace)), key=lambda i: (trace[i], i))
    return best + 1


def stop_point(trace: list[float], patience: int) -> tuple[int, int | None]:
    """(best round so far, round at which ``patience`` rounds passed without improvement)."""
    best, best_v = 1, float("inf")
    for i, v in enumerate(trace, 1):
        if v < best_v:
            best, best_v = i, v
        if i - best >= patience:
            return best, i
    return best, None


def fit_rent_model(split_matrix: DataFrame, params: TrainingParams = TrainingParams(), expected: int | None = None) -> FittedModel:
    """Fit on 'train', stop early on 'validation'. Rows need the features, label and split.

    ``expected`` is the best round of an earlier fit on similar data: the first fit is then
    long enough to see the patience run out after it, and a long search rarely starts anew.
    """
    fit_rows = split_matrix.filter(F.col("split") != "test")
    stats = fit_rows.filter(F.col("split") == "train").agg(F.percentile(LABEL, 0.5).alias("m"), F.count(F.lit(1)).alias("n")).first()
    median = float(stats["m"])
    mad = fit_rows.filter(F.col("split") == "train").agg(
        F.avg(F.abs(F.col(LABEL) - F.lit(median))).alias("d")
    ).first()["d"]
    scale = float(mad or 1.0) * SCALE_MADS or 1.0
    scaled = fit_rows.withColumn(SCALED, (F.col(LABEL) - F.lit(median)) / F.lit(scale))
    train = scaled.filter(F.col("split") == "train")
    valid = scaled.filter(F.col("split") == "validation")
    prep = _preparation(params).fit(train)
    train_x = _in_few_parts(prep.transform(train).select("_f_vec", SCALED), stats["n"]).persist()
    valid_x = prep.transform(valid).select("_f_vec", SCALED).persist()
    has_valid = not valid_x.isEmpty()

    rounds = min(params.max_rounds, max(FIRST_FIT_ROUNDS, (expected or 0) + params.patience))
    while True:
        gbt = _gbt(params, rounds).fit(train_x)
        if not has_valid:
            trace, best = [], rounds
            break
        trace = [e * scale for e in gbt.evaluateEachIteration(valid_x, "absolute")]
        best, stop = stop_point(trace, params.patience)
        if stop is not None:
            trace = trace[:stop]
            break
        if rounds >= params.max_rounds:
            break
        rounds = min(params.max_rounds, max(2 * rounds, best + params.patience))
    if not params.keep_best:
        best = gbt.getNumTrees
    elif best != gbt.getNumTrees:
        gbt = first_trees(gbt, best)
    train_x.unpersist()
    valid_x.unpersist()
    pipeline = PipelineModel(stages=list(prep.stages) + [gbt, _unscale(median, scale)])
    return FittedModel(pipeline, list(FEATURES), best, median, scale, trace)


def feature_importance(model, test_rows: DataFrame, features=FEATURES) -> DataFrame:
    """How much each feature moves the model's test predictions.

    Each feature in turn is held at its test median (numeric) or most frequent
    value (categorical, ties to the smallest); its importance is the mean
    squared change of prediction, scaled so all features sum to 100. All
    variants are scored in one pass, each row with its plain prediction beside it.
    """
    numeric = [f for f in features if f not in CATEGORICAL_FEATURES]
    cats = [f for f in features if f in CATEGORICAL_FEATURES]
    medians = test_rows.agg(*[F.percentile(F.col(f).cast("double"), 0.5).alias(f) for f in numeric]).first()
    modes = {}
    for c in cats:
        row = test_rows.groupBy(c).count().orderBy(F.desc("count"), F.asc(c)).first()
        modes[c] = row[c] if row else None
    dtypes = dict(test_rows.dtypes)
    # Medians of whole-number features may be halves: hold them as doubles.
    test_rows = test_rows.withColumns({f: F.col(f).cast("double") for f in numeric})
    dtypes |= dict.fromkeys(numeric, "double")
    plain = model.transform(test_rows).select(*test_rows.columns, F.col(PREDICTION).alias("_p0"))
    variants = plain.drop(PREDICTION).withColumn("_held", F.explode(F.array(*[F.lit(f) for f in features])))
    for f in features:
        held = medians[f] if f in numeric else modes[f]
        variants = variants.withColumn(
            f, F.when(F.col("_held") == f, F.lit(held).cast(dtypes[f])).otherwise(F.col(f))
        )
    raw = model.transform(variants).groupBy("_held").agg(F.avg((F.col(PREDICTION) - F.col("_p0")) ** 2).alias("raw"))
    rows = {r["_held"]: float(r["raw"] or 0.0) for r in raw.collect()}
    total = sum(rows.values())
    share = {f: (rows.get(f, 0.0) * 100.0 / total if total > 0 else 100.0 / len(features)) for f in features}
    order = sorted(features, key=lambda f: (-share[f], f))
    spark = test_rows.sparkSession
    return spark.createDataFrame(
        [(f, share[f], order.index(f) + 1) for f in features], "feature string, importance double, rank int"
    )


def new_run_id() -> str:
    return uuid.uuid4().hex
