"""Table storage on plain Parquet: versioned tables and batch-keyed appends.

Parquet has no MERGE, so a merged table is written as a new version folder,
never over the version being read, and a version only counts once its row is
in the table's commit log. Appends are partitioned by ``month`` and by the
batch that wrote them, and a retried batch overwrites only its own folders
(dynamic partition overwrite), so a replay never duplicates rows.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def time_version() -> str:
    """A version id that sorts in commit order (microseconds since the epoch)."""
    return f"{int(time.time() * 1_000_000):020d}"


def batch_version(batch_id: int) -> str:
    return f"{int(batch_id):020d}"


class VersionedTable:
    """A table whose every write is a complete new version."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def write(self, df: DataFrame, version: str | None = None) -> str:
        """Write ``df`` as ``version`` and commit it.

        Every attempt has a folder of its own, so writing a version again never
        touches the files that a reader, or ``df`` itself, is reading.
        """
        version = version or time_version()
        path = self.save(df, f"{self.root}/{self.name}/version={version}/{uuid.uuid4().hex}")
        row = [(self.name, version, path, datetime.now(timezone.utc))]
        self.spark.createDataFrame(row, COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
            self.commits_path
        )
        return path

    def save(self, df: DataFrame, path: str) -> str:
        """Write the files of a version; returns the path to open them by."""
        df.write.parquet(path)
        return path

    def open(self, path: str) -> DataFrame:
        return self.spark.read.parquet(path)

    def latest(self) -> list[tuple[str, str, datetime]]:
        """(version, path, time of commit) of the latest attempt at each version, in order of version."""
        log = read_if_present(lambda: self.spark.read.schema(COMMIT_SCHEMA).json(self.commits_path))
        if log is None:
            return []
        own = log.filter(F.col("table") == self.name).groupBy("version").agg(F.max(F.struct("committed_at", "path")).alias("c"))
        return [(r["version"], r["c"]["path"], r["c"]["committed_at"]) for r in own.orderBy("version").collect()]

    def current(self) -> tuple[str, str] | None:
        """The greatest committed version and its path (the latest attempt's), or None."""
        found = self.latest()
        return found[-1][:2] if found else None

    def current_version(self) -> str | None:
        found = self.current()
        return found[0] if found else None

    def read(self) -> DataFrame | None:
        found = self.current()
        return self.open(found[1]) if found else None


def read_if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when its path does not exist; any other failure is raised."""
    try:
        return read()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def month_of(ts_col: str = "collected_at"):
    """'YYYY-MM' of a timestamp in the session time zone (UTC)."""
    return F.date_format(F.col(ts_col), "yyyy-MM")


def append_by_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Append ``df`` (which has a ``month`` column) under ``root`` as batch ``batch_id``.

    Rows land in ``month=.../batch_id=...`` folders; writing the same batch
    again replaces exactly the folders it wrote before.
    """
    append_rows(df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")), root)


def append_rows(df: DataFrame, root: str) -> None:
    """Append rows that name their ``month`` and ``batch_id``, in place of what these batches wrote before."""
    (
        df.sortWithinPartitions("month", "batch_id", "source", "external_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month", "batch_id")
        .parquet(root)
    )


def read_appended(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Read a batch-appended table; ``schema`` names its data and partition columns."""
    full = T.StructType(
        list(schema.fields)
        + [T.StructField("month", T.StringType()), T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(full).parquet(root)


def input_key(spark: SparkSession, paths: list[str], extra: str = "") -> str:
    """A key for data derived from the files under ``paths``: their names, sizes and times, and ``extra``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    row = files.agg(
        F.count("*"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))
    ).first()
    return hashlib.sha1(f"{row[0]}|{row[1]}|{extra}".encode()).hexdigest()
