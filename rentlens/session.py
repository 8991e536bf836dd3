"""Session settings, table locations and the shared working folder.

Jobs read tables as ``<data_dir>/<name>.parquet`` and write their own outputs
(table versions, quarantines, models, stream checkpoints) under a workspace in
the shared folder the cluster names in ``spark.checkpoint.dir``; the workspace
can be pointed elsewhere with ``spark.rentlens.workspace``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORKSPACE_CONF = "spark.rentlens.workspace"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: hours, months and parsing are all UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A path for streams that finds a table whether it is one file or a folder of files.

    Streams refuse the plain path of a single file, and take it as a pattern.
    """
    return f"{data_dir.rstrip('/')}/{name}.{{parquet}}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    use_utc(spark)
    return spark.read.parquet(table_path(data_dir, name))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It is read from the session and never invented here: on a cluster it must
    be storage that every executor and the driver see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(it holds table versions, models and stream progress)"
        )
    return root.rstrip("/")


def workspace(spark: SparkSession) -> str:
    """Root folder for everything the jobs write."""
    explicit = spark.conf.get(WORKSPACE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{checkpoint_root(spark)}/rentlens"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register the configured folder with the context so ``checkpoint()`` works."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{checkpoint_root(spark)}/rdd")


def new_run_dir(spark: SparkSession, kind: str) -> str:
    """A fresh folder for one run's outputs, never shared with another run."""
    return f"{workspace(spark)}/{kind}/{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots before CPU-heavy per-row work.

    Only when the input has fewer partitions than the cluster can run at once
    (a few large files); on big inputs the scan already yields enough tasks and
    nothing changes.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df
