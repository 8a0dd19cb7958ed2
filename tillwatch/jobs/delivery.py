"""Export staged files to external tables in a folder or a database.

A staged file is the set of rows in one table that share a ``filename`` and ``file_dt``. Targets are
append-only. An interrupted export resumes by sending only the rows missing from the target.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rows import sum_amount
from tillwatch.functions.temporal import in_days
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.quality import require_columns
from tillwatch.schemas import Feed, to_ddl
from tillwatch.session import run_concurrently, ensure_dir, scratch_scope, written
from tillwatch.sources.database import Database
from tillwatch.warehouse import Table, tables

FILE = ["filename", "file_dt"]

# Stored in the target itself, so that each target has its own delivery log.
DELIVERED_FILES = Table(
    "meta",
    "stg_delivered_files",
    {
        "table_name": "string",
        "filename": "string",
        "file_dt": "date",
        "export_no": "int",
    },
)


class DeliveryError(RuntimeError):
    """Raised when a file's rows in the target do not match its staged rows."""


class Target(Protocol):
    def read(self, table: Table) -> DataFrame:
        """Read the table's business columns, creating an empty table if it does not exist."""

    def append(self, table: Table, rows: DataFrame) -> None: ...


@dataclass(frozen=True)
class FolderTarget:
    """A target that stores each table as Parquet in its own subfolder."""

    spark: SparkSession
    folder: str

    def read(self, table: Table) -> DataFrame:
        ensure_dir(self.spark, f"{self.folder}/{table.name}")
        return self.spark.read.schema(to_ddl(table.columns)).parquet(
            f"{self.folder}/{table.name}"
        )

    def append(self, table: Table, rows: DataFrame) -> None:
        rows.select(*table.columns).write.mode("append").parquet(
            f"{self.folder}/{table.name}"
        )


@dataclass(frozen=True)
class DatabaseTarget:
    """A database target whose table names follow a ``pattern`` such as ``stg.{name}``."""

    database: Database
    pattern: str = "stg.{name}"

    def read(self, table: Table) -> DataFrame:
        self.append(
            table, self.database.spark.createDataFrame([], to_ddl(table.columns))
        )
        df = self.database.select(
            f"SELECT * FROM {self.pattern.replace('{name}', table.name)}"
        )
        return require_columns(df, table.columns, table.name)

    def append(self, table: Table, rows: DataFrame) -> None:
        self.database.insert(
            self.pattern.replace("{name}", table.name), rows.select(*table.columns)
        )


def compute_file_totals(rows: DataFrame, table: Table) -> DataFrame:
    """Compute per-file control totals: ``total_rows``, ``null_cells``, ``total_amt`` (if any) and ``checksum``."""
    total_amount = (
        sum_amount("amt")
        if "amt" in table.columns
        else F.lit(None).cast("decimal(38,2)")
    )
    return rows.groupBy(F.lit(table.name).alias("table_name"), *FILE).agg(
        F.count("*").alias("total_rows"),
        sum(F.count_if(F.isnull(name)) for name in table.columns).alias("null_cells"),
        total_amount.alias("total_amt"),
        F.sum(F.hash(*table.columns)).alias("checksum"),
    )


def send_files(target: Target, table: Table, rows: DataFrame) -> DataFrame:
    """Append the ``rows`` missing from the target and return all target rows for those files.

    ``rows`` must contain complete files.
    """
    file_keys_df = written(rows.select(*FILE).distinct(), "files")
    file_dates = collect_distinct_dates(file_keys_df, "file_dt")

    def read_target_rows() -> DataFrame:
        return (
            target.read(table)
            .filter(in_days("file_dt", file_dates))
            .join(file_keys_df, FILE, "left_semi")
            .select(*table.columns)
        )

    if file_dates:
        existing_df = written(read_target_rows(), "arrived")
        target.append(
            table,
            (
                rows
                if existing_df.isEmpty()
                else rows.select(*table.columns).exceptAll(existing_df)
            ),
        )
    return read_target_rows()


def deliver_pending_files(
    spark: SparkSession, staged_by_feed: Mapping[Feed, DataFrame], target: Target
) -> None:
    """Send undelivered files, reconcile their control totals with the target, and record them as delivered."""

    def send_and_verify(table: Table, rows: DataFrame) -> DataFrame:
        pending_df = rows.join(
            delivered_df.filter(F.col("table_name") == table.name), FILE, "left_anti"
        )
        expected_totals_df = written(compute_file_totals(pending_df, table), "totals")
        if mismatch := expected_totals_df.exceptAll(
            compute_file_totals(send_files(target, table, pending_df), table)
        ).first():
            raise DeliveryError(
                f"{table.name} at the target does not match staging for {mismatch.filename}."
            )
        return expected_totals_df

    with scratch_scope(spark):
        delivered_df = written(target.read(DELIVERED_FILES), "delivered")
        export_no = 1 + (delivered_df.agg(F.max("export_no")).first()[0] or 0)
        sent_totals = run_concurrently(
            spark,
            [
                partial(send_and_verify, tables.STAGING_TABLES[feed], df)
                for feed, df in staged_by_feed.items()
            ],
        )
        target.append(
            DELIVERED_FILES,
            union_all(sent_totals).withColumn("export_no", F.lit(export_no)),
        )
