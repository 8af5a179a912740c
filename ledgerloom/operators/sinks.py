"""Writing tables so that a stopped or repeated run never loses or doubles rows.

Parquet folders cannot be updated in place, and overwriting a table that is
being read fails.  A table written here is therefore a sequence of versions.
``publish`` writes the whole new state to a folder of its own and then appends
a commit record with the version, the folder and the columns.  Readers follow
the records only: an unfinished write is never seen, a version may be empty,
and finding the newest one lists no data files.  Nothing is deleted.

``mark_done`` / ``done_steps`` keep a small append-only log of finished steps
so that step-by-step jobs resume where they stopped.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COL = "load_version"
_COMMIT_SCHEMA = f"{VERSION_COL} int, attempt string, columns string"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """The table's commit records, None if nothing was published."""
    try:
        return spark.read.schema(_COMMIT_SCHEMA).parquet(f"{path.rstrip('/')}/commits")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Highest committed version of a published table, None if it has none."""
    commits = _commits(spark, path)
    return None if commits is None else commits.agg(F.max(VERSION_COL)).first()[0]


def publish(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` as the next version of the table at ``path``; returns the version.

    Two writers that finish together may commit the same number.  Their rows stay
    apart, and all readers take the same one of the two.
    """
    spark = df.sparkSession
    root = path.rstrip("/")
    version = (latest_version(spark, root) or 0) + 1
    attempt = f"w{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(f"{root}/rows/{VERSION_COL}={version}/attempt={attempt}")
    spark.createDataFrame([(version, attempt, df.schema.json())], _COMMIT_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{root}/commits")
    return version


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One committed version of a published table, read from its own folder only."""
    commits = _commits(spark, path)
    record = None if commits is None else (
        commits.filter(F.col(VERSION_COL) == version).orderBy("attempt").first())
    if record is None:
        raise ValueError(f"{path} has no version {version}")
    columns = T.StructType.fromJson(json.loads(record["columns"]))
    folder = f"{path.rstrip('/')}/rows/{VERSION_COL}={version}/attempt={record['attempt']}"
    return spark.read.schema(columns).parquet(folder).select(*columns.names)


def read_all_versions(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every committed version, with their ``load_version``."""
    commits = _commits(spark, path)
    newest = commits.orderBy(F.desc(VERSION_COL)).first()
    columns = T.StructType.fromJson(json.loads(newest["columns"]))
    rows = spark.read.schema(T.StructType([*columns, T.StructField(VERSION_COL, T.IntegerType()),
                                           T.StructField("attempt", T.StringType())])
                             ).parquet(f"{path.rstrip('/')}/rows")
    # One row per version.
    chosen = commits.groupBy(VERSION_COL).agg(F.min("attempt").alias("attempt"))
    return rows.join(F.broadcast(chosen), [VERSION_COL, "attempt"], "left_semi").drop("attempt")


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a published table, None if nothing was published."""
    version = latest_version(spark, path)
    if version is None:
        return None
    return read_version(spark, path, version)


_LOG_SCHEMA = "step string, detail string, recorded_at long"


def mark_done(spark: SparkSession, log_path: str, steps: dict[str, str]) -> None:
    """Record finished steps, each with a detail, in the job's progress log."""
    now = time.time_ns()
    spark.createDataFrame([(s, d, now) for s, d in steps.items()], _LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(log_path)


def done_steps(spark: SparkSession, log_path: str) -> dict[str, str]:
    """Finished steps of a job with their latest detail (the log is one small row per step)."""
    try:
        rows = spark.read.schema(_LOG_SCHEMA).parquet(log_path).collect()
    except AnalysisException:
        return {}
    return {r["step"]: r["detail"] for r in sorted(rows, key=lambda r: r["recorded_at"])}


def clustered(df: DataFrame, partition_cols: Sequence[str], sort_cols: Sequence[str]) -> DataFrame:
    """Lay rows out for a partitioned write that later key filters can skip through.

    Range partitioning on the partition columns followed by the sort keys
    gives each task a contiguous slice: a large partition value is spread over
    several tasks (no single task writes a whole month), each task writes few
    partition folders, and files come out sorted so Parquet statistics prune
    row groups on the sort keys.
    """
    keys = [*partition_cols, *sort_cols]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)
