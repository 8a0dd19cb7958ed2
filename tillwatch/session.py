"""Spark session settings, shared scratch space and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Writing a month of daily partitions from a single task is slow, even when they are small.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # A run has hundreds of similar stages; share the codegen cache across them and their streaming queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Capturing the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark estimates an input without size statistics at several exabytes.
_UNKNOWN_SIZE = 1 << 56

_scratch_tables: ContextVar[list[str]] = ContextVar("scratch_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. These settings do not affect results."""
    builder = SparkSession.builder.appName("tillwatch").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The application's folder under ``spark.checkpoint.dir``. Only local mode may leave that unset."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillwatch-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as a scratch Parquet table on shared storage.

    The result survives executor loss and changes to its inputs, and gives the planner accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, label)
    _scratch_tables.get([]).append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """On exit, delete only the scratch tables that ``written`` created inside the block.

    Yields a version of ``written`` bound to the enclosing scope, for results that must outlive the block.
    """
    created_paths: list[str] = []
    outer_context = copy_context()
    token = _scratch_tables.set(created_paths)
    try:
        yield partial(outer_context.run, written)
    finally:
        _scratch_tables.reset(token)
        for path in created_paths:
            filesystem, hadoop_path = _get_file_system(spark, path)
            filesystem.delete(hadoop_path, True)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total input size of ``rows`` without running a job. Inputs of unknown size count as 0."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast join threshold, without running a job."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark jobs concurrently, waiting for all of them to finish before raising any failure."""
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]


def _get_file_system(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as Spark reports it: absolute and including the file system scheme."""
    filesystem, hadoop_path = _get_file_system(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _get_file_system(spark, path)
    return filesystem.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    filesystem, hadoop_path = _get_file_system(spark, folder)
    return (
        [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]
        if filesystem.exists(hadoop_path)
        else []
    )


def ensure_dir(spark: SparkSession, path: str) -> bool:
    """Create a directory if it does not exist. Return whether it was created."""
    filesystem, hadoop_path = _get_file_system(spark, path)
    return not filesystem.exists(hadoop_path) and filesystem.mkdirs(hadoop_path)
