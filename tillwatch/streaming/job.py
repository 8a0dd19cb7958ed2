"""Base class for streaming jobs, and a helper that replays stored tables through them."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwatch.functions.temporal import in_days
from tillwatch.operators.bags import collect_distinct_dates
from tillwatch.session import scratch_path, scratch_scope
from tillwatch.warehouse import Table, Warehouse


class StreamJob(ABC):
    """Base class for jobs that merge micro-batches into the warehouse tables listed in ``writes``.

    Spark may redeliver a batch after a restart. The batch then has the same ``load_id``, and
    ``apply`` must be idempotent, leaving the tables as if it had been delivered once.
    """

    writes: Collection[Table]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    @abstractmethod
    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        """Update the tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        stream_df: DataFrame,
        checkpoint_path: str,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start consuming ``stream_df``, resuming from the checkpoint at ``checkpoint_path``.

        The query stops after processing all available data, unless ``trigger_interval`` is set, e.g. to '1 minute'.
        """
        self.warehouse.create(self.writes)
        stream_id = hashlib.sha256(checkpoint_path.encode()).hexdigest()[:8]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.warehouse.spark):
                self.apply(batch_df, f"{stream_id}-{batch_id}")

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_path)
        )


def replay(
    job: StreamJob, df: DataFrame, date_col: Column | None = None, num_batches: int = 3
) -> DataFrame:
    """Stream ``df`` through a job in batches of whole days, in ascending order, and return the job's result.

    ``date_col`` defaults to ``file_dt``; rows with a null date go in the first batch. Each batch is written to a
    landing directory, and the job is restarted from its checkpoint to process it, as a scheduler would do.
    """
    spark = df.sparkSession
    dated_df = df.withColumn("_day", F.col("file_dt") if date_col is None else date_col)
    days = collect_distinct_dates(dated_df, "_day")
    replay_dir = scratch_path(spark, "replay")
    for batch_no in range(num_batches):
        batch_filter = in_days(
            "_day",
            days[
                len(days)
                * batch_no
                // num_batches : len(days)
                * (batch_no + 1)
                // num_batches
            ],
        )
        if batch_no == 0:
            batch_filter |= F.isnull("_day")
        dated_df.filter(batch_filter).drop("_day").write.mode("append").parquet(
            f"{replay_dir}/landing"
        )
        stream_df = spark.readStream.schema(df.schema).parquet(f"{replay_dir}/landing")
        job.start(stream_df, f"{replay_dir}/checkpoint").awaitTermination()
    return job.result()
