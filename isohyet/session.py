"""Spark session setup and helpers for materializing intermediate results to shared storage."""

import math
import os
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from isohyet.schemas import Schema

Materialize = Callable[[DataFrame], DataFrame]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Sorting this many readings takes a few hundred megabytes of memory per task.
ROWS_PER_TASK = 500_000

# These settings do not affect results. They improve performance and align ad hoc SQL with Gold's UTC dates.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A few megabytes can span hundreds of table partitions. Limit coalescing so one task does not write them serially.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A pipeline stage runs dozens of plans, which would evict each other from the default-sized codegen cache.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop forks a process for each local file it creates. VFORK reduces that overhead.
LOCAL_JAVA_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -Djdk.lang.Process.launchMechanism=VFORK"


def session_builder(app_name: str = "isohyet") -> SparkSession.Builder:
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)


def local_session_builder(
    app_name: str = "isohyet", cores: int | None = None
) -> SparkSession.Builder:
    """Return a local-mode session builder with shuffle and file listing parallelism set to the core count."""
    cores = cores or os.cpu_count()
    builder = session_builder(app_name).master(f"local[{cores}]")
    builder.config("spark.sql.shuffle.partitions", cores)
    builder.config("spark.sql.sources.parallelPartitionDiscovery.parallelism", cores)
    if sys.platform == "linux":
        builder.config("spark.driver.defaultJavaOptions", LOCAL_JAVA_OPTIONS)
    return builder


def configure_session(spark: SparkSession) -> SparkSession:
    """Allow duplicate JSON keys, keeping the last value. Spark only exposes this as a session-level setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="isohyet-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder. Paths are grouped by application so they can expire together."""
    return f"{get_shared_folder(spark).rstrip('/')}/isohyet-{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def _write_and_read(rows: DataFrame, path: str, spark: SparkSession) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. It also gives Spark accurate size statistics for choosing
    broadcast joins. The files are not deleted, because the caller's result may still read them.
    """
    return _write_and_read(
        rows, new_scratch_path(rows.sparkSession, "step"), rows.sparkSession
    )


@contextmanager
def short_lived_results(spark: SparkSession) -> Iterator[Materialize]:
    """Yield a ``materialize`` function whose output is deleted on exit, for long-running jobs such as streams.

    Only the randomly named scratch directory created by this call is deleted.
    """
    scratch_dir = new_scratch_path(spark, "batch")
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch_dir)
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    fs.mkdirs(path)
    try:
        yield lambda rows: _write_and_read(
            rows, f"{scratch_dir}/{uuid.uuid4().hex}", spark
        )
    finally:
        fs.delete(path, True)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame if it has fewer partitions than cores. Use this before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Return a partition count that uses all cores and limits each task to about ``ROWS_PER_TASK`` rows.

    This triggers a count. By default, Spark uses a fixed number of shuffle partitions and coalesces them by compressed
    size. Narrow readings compress so well that a single task would end up sorting millions of rows.
    """
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / ROWS_PER_TASK),
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    columns = ", ".join(
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all of them to finish, and return their results."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
