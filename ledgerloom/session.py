"""Spark session settings and the shared work folder.

The settings below are the ones every job relies on: adaptive execution
(runtime coalescing, skew-join splitting and broadcast conversion), UTC
session time and no web UI.  Jobs that persist intermediate tables or
streaming progress write under the cluster's shared checkpoint folder, read
from the session (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ledgerloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


# Bytes as Parquet and shuffle files hold them.  Columns of ids take some thirty times as much in the
# memory of a join or an aggregation.
TASK_BYTES = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.files.maxPartitionBytes": 16 << 20,
}

# A shuffle is dealt into so many parts, of which Spark joins small ones up to the size above; it never
# divides a part of an aggregation.  They keep to that size in shuffles of up to 8 GB.
SHUFFLE_PARTS = 1_000
INITIAL_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def bound_setting(spark: SparkSession, key: str, most: int) -> None:
    """Lower a size among the session's settings to ``most`` bytes; a smaller one stays."""
    number, unit = re.match(r"(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > most:
        spark.conf.set(key, f"{most}b")


def bound_tasks(spark: SparkSession) -> None:
    """Keep what one task reads small, so that its memory doesn't grow with the tables.

    Smaller sizes and more parts of a shuffle that the session already has stay.
    """
    for key, most in TASK_BYTES.items():
        bound_setting(spark, key, most)
    parts = max(int(spark.conf.get(key, None) or 0) for key in (INITIAL_PARTS, "spark.sql.shuffle.partitions"))
    spark.conf.set(INITIAL_PARTS, str(max(parts, SHUFFLE_PARTS)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a job must not fall back to a
    machine-local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set for this session")
        # A single-machine session has no shared folder; use a private one.
        root = tempfile.mkdtemp(prefix="ledgerloom-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A stable folder for one job's tables under the shared folder."""
    return f"{checkpoint_root(spark)}/ledgerloom/{job}"


def input_folder(spark: SparkSession, job: str, sf_dir: str) -> str:
    """A stable folder for one job's tables built from one input folder."""
    tag = hashlib.sha1(sf_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{job_folder(spark, job)}/{tag}"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    return f"{job_folder(spark, job)}/run-{uuid.uuid4().hex[:12]}"
