"""Results that an operator keeps in between, in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rentlens.session import ensure_checkpoint_dir

# Read when a DataFrame is made: whether its shuffle files go as soon as an action on it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Write rows to the checkpoint folder and go on from there.

    The lineage ends there, so a lost executor costs no earlier work, and the shuffle
    files that led there are removed at once. Spark removes the written rows with the
    DataFrame if spark.cleaner.referenceTracking.cleanCheckpoints is on.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    before = spark.conf.get(_CLEANUP)
    spark.conf.set(_CLEANUP, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(_CLEANUP, before)
