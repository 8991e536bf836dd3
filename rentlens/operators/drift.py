"""How far the values that a model is asked about have moved from those it learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.config import CATEGORICAL_FEATURES, FEATURES

CUTS = tuple(k / 10 for k in range(1, 10))
LEAST_SHARE = 0.0001  # an empty bin counts as this much, so that the index stays finite


def _binned(rows: DataFrame, cuts: dict[str, list[float]]) -> DataFrame:
    """feature, bin and n: how many rows have each feature in each bin."""

    def bin_of(name: str) -> Column:
        if name not in cuts:
            return F.col(name).cast("string")
        value = F.col(name).cast("double")
        below = [F.when(value > F.lit(cut), 1).otherwise(0) for cut in cuts[name]]  # a value on a cut is in the lower bin
        return sum(below, F.lit(0)).cast("string")

    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), bin_of(f).alias("bin")) for f in FEATURES])
    return rows.select(F.explode(pairs).alias("x")).groupBy("x.feature", "x.bin").agg(F.count(F.lit(1)).alias("n"))


def feature_drift(training: DataFrame, traffic: DataFrame) -> DataFrame:
    """The population stability index of each model feature between two tables of features.

    Numbers fall into the tenths of the training values, texts into one bin each. Also gives
    both means, which texts do not have. Two equal tables have an index of 0.
    """
    numeric = [f for f in FEATURES if f not in CATEGORICAL_FEATURES]
    found = training.agg(*[F.percentile(F.col(f).cast("double"), list(CUTS)).alias(f) for f in numeric]).first()
    cuts = {f: sorted(set(found[f] or [])) for f in numeric}

    shares = []
    for rows, name in ((training, "p"), (traffic, "q")):
        bins = _binned(rows, cuts)
        totals = bins.groupBy("feature").agg(F.sum("n").alias("rows"))
        shares.append(bins.join(F.broadcast(totals), "feature").select("feature", "bin", (F.col("n") / F.col("rows")).alias(name)))
    p, q = (F.greatest(F.coalesce(name, F.lit(0.0)), F.lit(LEAST_SHARE)) for name in ("p", "q"))
    index = shares[0].join(shares[1], ["feature", "bin"], "full_outer").groupBy("feature").agg(F.sum((q - p) * F.log(q / p)).alias("psi"))

    means = [rows.agg(*[F.avg(F.col(f).cast("double")).alias(f) for f in numeric]).first() for rows in (training, traffic)]
    table = [(f, *[m[f] if f in numeric else None for m in means]) for f in FEATURES]
    table = training.sparkSession.createDataFrame(table, "feature string, train_mean double, traffic_mean double")
    return table.join(index, "feature", "left").select("feature", F.coalesce("psi", F.lit(0.0)).alias("psi"), "train_mean", "traffic_mean")
