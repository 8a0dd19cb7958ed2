"""Size shuffles by their input, so that more data means more tasks rather than larger ones.

Adaptive query execution (AQE) never exceeds the session's shuffle partition count, and it coalesces partitions by
compressed size. Rows that compress well and are then sorted several times use many times that size in task memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from tillwatch.session import estimate_input_bytes

TASK_BYTES_SETTING = "spark.tillwatch.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20
MAX_TASKS = 100_000

# Minimum file size assumed per row when a row count is given, however well the data compresses.
_MIN_ROW_BYTES = 32


def estimate_num_tasks(rows: DataFrame, weight: float = 1, count: int = 0) -> int:
    """Estimate the task count from the input file size of ``rows``, scaled by the expansion factor ``weight``.

    Pass a row ``count`` for highly repetitive data, since its compressed file size understates its actual size.
    """
    bytes_per_task = int(
        rows.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES))
    )
    input_bytes = max(estimate_input_bytes(rows), count * _MIN_ROW_BYTES)
    return min(MAX_TASKS, max(1, math.ceil(input_bytes * weight / bytes_per_task)))


def is_small(rows: DataFrame) -> bool:
    """Return whether ``rows`` fits in one task, making a full shuffle cheaper than an extra job to avoid it."""
    return estimate_num_tasks(rows) == 1


def is_large(rows: DataFrame, count: int = 0) -> bool:
    """Return whether ``rows`` needs more than one task per core, and therefore an explicit partition count."""
    return (
        estimate_num_tasks(rows, count=count)
        > rows.sparkSession.sparkContext.defaultParallelism
    )


def spread(rows: DataFrame, *keys: str | Column, tasks: int | None = None) -> DataFrame:
    """Repartition by ``keys`` into ``tasks`` partitions, defaulting to ``estimate_num_tasks(rows)``.

    If that is at most one task per core, Spark chooses the partition count instead.
    """
    tasks = tasks or estimate_num_tasks(rows)
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)
