"""Spark session setup, the shared work directory, and reliable checkpoints that survive executor loss."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item")
Result = TypeVar("Result")

SHARED_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
CONCURRENT_JOBS = 12
MIN_TASK_ROWS = 2000
PARQUET_CODEC = "zstd"

# Static settings that can only be set at session startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

# Defaults the jobs are tuned for; cluster configuration takes precedence.
QUERY_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Planner size estimates can be far too low, so leave larger broadcasts to AQE, which uses runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session tuned for the jobs; ``settings`` take precedence. The jobs also run in any other session."""
    builder = SparkSession.builder.appName("chartlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    current_conf = spark.conf.getAll
    for name in QUERY_DEFAULTS.keys() - current_conf.keys():
        spark.conf.set(name, QUERY_DEFAULTS[name])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_dir(spark)}/{prefix}_{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_compute(
    df: DataFrame, *key: str, size: int | None = None
) -> DataFrame:
    """Repartition by ``key`` for compute-intensive work, preventing AQE from coalescing small partitions.

    ``size`` is an optional row count estimate, used to avoid over-partitioning small tables.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartition(
        (
            num_partitions
            if size is None
            else min(num_partitions, size // MIN_TASK_ROWS + 1)
        ),
        *key,
    )


def materialize(df: DataFrame, release_shuffles: bool = False) -> DataFrame:
    """Checkpoint ``df`` to the shared directory, truncating its lineage.

    With ``release_shuffles``, Spark deletes this step's shuffle files immediately instead of waiting for
    garbage collection, which matters when they are as large as the input.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    if not release_shuffles:
        return df.checkpoint()
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return df.select("*").checkpoint()
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_parquet(df: DataFrame, partition_by: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so that reads of wide tables can prune partitions and columns."""
    spark = df.sparkSession
    df.write.parquet(
        path := new_work_dir(spark, "rows"),
        partitionBy=partition_by,
        compression=PARQUET_CODEC,
    )
    return spark.read.schema(df.schema).parquet(path)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that small Spark jobs share the cluster."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)


def metadata_frame(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame of metadata rows without starting Python workers."""
    rows_json = F.lit(json.dumps(list(rows), default=str))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(rows_json, f"array<struct<{schema}>>"))
    )
