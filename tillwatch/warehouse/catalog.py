"""Manage the warehouse as partitioned Parquet tables in the Spark catalog. Supports one writer at a time."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.rows import quoted
from tillwatch.operators.bags import repeat_rows, split_counts
from tillwatch.operators.quality import require_columns
from tillwatch.operators.scd2 import valid_at_sql
from tillwatch.schemas import to_ddl
from tillwatch.session import (
    run_concurrently,
    ensure_dir,
    list_dir,
    qualified_path,
    scratch_path,
)
from tillwatch.warehouse import tables
from tillwatch.warehouse.tables import SINGLE_PARTITION_COLUMN, Table

# Optional column with the number of times to write a row. Rows are replicated only after the shuffle.
COPIES = "copies"

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BROADCAST_TO_SHUFFLE_RATIO = 100


class Warehouse:
    """Manages the tables stored under ``root`` and registered in catalog databases named ``<name>_<layer>``.

    If ``name`` is omitted, it is derived from the root path, so that warehouses never share a table.
    """

    def __init__(self, spark: SparkSession, root: str, name: str | None = None) -> None:
        self.spark = spark
        self.root = qualified_path(spark, root)
        self.name = (
            name or f"tillwatch_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}"
        )
        self.buckets: dict[Table, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return a temporary warehouse at a new path in the shared checkpoint directory, for dry runs and previews."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def full_name(self, table: Table) -> str:
        return f"{self.name}_{table.layer}.{table.name}"

    @property
    def view_name(self) -> str:
        return f"{self.name}_{tables.TERMINAL_HISTORY.layer}.{tables.CURRENT_TERMINALS_VIEW}"

    def create(
        self,
        required_tables: Collection[Table] = tables.ALL_TABLES,
        id_buckets: int | None = None,
    ) -> Warehouse:
        """Create any missing tables and register the existing data under the root. No rows are modified.

        The transaction fact table gets an id index with ``id_buckets`` buckets, defaulting to the session's number
        of shuffle partitions. The bucket count cannot be changed later and sets the parallelism of index lookups.
        """
        if tables.TRANSACTION_FACT in required_tables:
            required_tables = {
                *required_tables,
                tables.TRANSACTION_IDS,
                tables.PENDING_STEPS,
            }
            self._settle_buckets(tables.TRANSACTION_IDS, id_buckets)
        for layer in {table.layer for table in required_tables}:
            self._create_database(layer)
        run_concurrently(
            self.spark,
            [partial(self._create_table, table) for table in required_tables],
        )
        if tables.TERMINAL_HISTORY in required_tables:
            self.spark.sql(f"""CREATE OR REPLACE VIEW {self.view_name} AS
                    SELECT {", ".join(tables.TERMINAL_HISTORY.columns)}
                    FROM {self.full_name(tables.TERMINAL_HISTORY)}
                    WHERE {valid_at_sql("localtimestamp()")}""")
        return self

    def read(self, table: Table) -> DataFrame:
        """Read the table, including its technical columns."""
        df = self.spark.table(self.full_name(table))
        # A partition filter makes the planner estimate size from the files instead of assuming a huge table.
        if table.partition == SINGLE_PARTITION_COLUMN:
            return df.filter(f"{SINGLE_PARTITION_COLUMN} = 0").drop(
                SINGLE_PARTITION_COLUMN
            )
        return df.filter(f"{table.partition} IS NULL OR {table.partition} IS NOT NULL")

    def rows(self, table: Table) -> DataFrame:
        """Read only the table's business columns."""
        return self.read(table).select(*table.columns)

    def values(self, table: Table, rows: Iterable[tuple]) -> DataFrame:
        """Build a small DataFrame of metadata rows for ``table`` from tuples of business, then technical, values."""
        columns = {**table.columns, **table.technical}
        arrow_table = pa.Table.from_pylist(
            [dict(zip(columns, map(str, row), strict=True)) for row in rows]
        )
        return require_columns(
            self.spark.createDataFrame(arrow_table), columns, table.name
        ).coalesce(1)

    def is_empty(self, table: Table) -> bool:
        return not self._partitions(table)

    def days(self, table: Table) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table, using only catalog metadata."""
        return sorted(
            date.fromisoformat(day)
            for day in self._partitions(table) - {NULL_PARTITION}
        )

    def append(self, table: Table, rows: DataFrame, regroup: bool = True) -> None:
        """Append rows, repartitioning them to avoid small files. Disable ``regroup`` to keep their partitioning."""
        self._insert(table, self._arranged(table, rows, regroup), overwrite=False)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[date | str | None] | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite the given ``partitions``, or the whole table, with ``rows``.

        ``rows`` must belong to these partitions and may be derived from them. Any that receive no rows are dropped.
        """
        existing_partitions = self._partitions(table, partitions)
        output_df = self._arranged(table, rows, regroup)
        observation = Observation()
        if existing_partitions:
            partitions_expr = f"collect_set(coalesce(string({table.partition}), '{NULL_PARTITION}')) AS partitions"
            output_df = output_df.observe(observation, F.expr(partitions_expr))
        self._insert(table, output_df, overwrite=True)
        if existing_partitions:
            self._drop_partitions(
                table, existing_partitions - set(observation.get["partitions"])
            )

    def truncate(
        self, table: Table, partitions: Iterable[date | str | None] | None = None
    ) -> None:
        """Drop the given ``partitions``, or all of them, and keep the table definition."""
        self._drop_partitions(table, self._partitions(table, partitions))

    @contextmanager
    def step(self, name: str) -> Iterator[bool]:
        """Mark a step as pending until the block succeeds. Yield whether a previous attempt left it pending."""
        was_pending = bool(self._partitions(tables.PENDING_STEPS, [name]))
        if not was_pending:
            self.spark.sql(
                f"ALTER TABLE {self.full_name(tables.PENDING_STEPS)} ADD PARTITION (step = {quoted(name)})"
            )
        yield was_pending
        self._drop_partitions(tables.PENDING_STEPS, [name])

    def _create_database(self, layer: str) -> None:
        database = f"{self.name}_{layer}"
        location = f"{self.root}/_catalog/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {quoted(location)}"
        )
        actual_location = self.spark.catalog.getDatabase(database).locationUri
        if location not in (
            qualified_path(self.spark, actual_location),
            qualified_path(self.spark, unquote(actual_location)),
        ):
            raise ValueError(
                f"The database {database} belongs to another warehouse, at {actual_location}."
            )

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.layer}/{table.name}"

    def _settle_buckets(self, table: Table, num_buckets: int | None) -> None:
        """Resolve the bucket count and persist it under the root, since reading with another count would miss rows."""
        marker_dir = f"{self.root}/_catalog/{table.name}.buckets"
        candidates = [
            *list_dir(self.spark, marker_dir),
            num_buckets or self.spark.conf.get("spark.sql.shuffle.partitions"),
        ]
        self.buckets[table] = int(candidates[0])
        ensure_dir(self.spark, f"{marker_dir}/{self.buckets[table]}")
        if num_buckets and num_buckets != self.buckets[table]:
            raise ValueError(
                f"{table.name} already exists with another number of buckets."
            )

    def _create_table(self, table: Table) -> None:
        """Create a managed table, then set its location to its directory, which may already contain data."""
        name = self.full_name(table)
        location = self._folder(table)
        bucket_clause = (
            f"CLUSTERED BY ({table.key}) INTO {self.buckets[table]} BUCKETS"
            if table in self.buckets
            else ""
        )
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.stored_columns)}) USING parquet
                PARTITIONED BY ({table.partition}) {bucket_clause} OPTIONS (partitionOverwriteMode 'dynamic')"""
        )
        is_new = ensure_dir(self.spark, location)
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {quoted(location)}")
        if not is_new:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")

    def _arranged(self, table: Table, rows: DataFrame, regroup: bool) -> DataFrame:
        """Cast rows to the table schema and optionally repartition to avoid small files. Large partitions stay split."""
        input_cols = set(rows.columns)
        defaults = {
            name: "NULL" for name in table.technical if name not in input_cols
        } | {SINGLE_PARTITION_COLUMN: "0"}
        select_exprs = [
            f"CAST({defaults.get(name, name)} AS {dtype}) {name}"
            for name, dtype in table.stored_columns.items()
        ]
        if COPIES in input_cols:
            rows = split_counts(rows, COPIES, _BROADCAST_TO_SHUFFLE_RATIO)
            select_exprs = [*select_exprs, COPIES]
        output_df = rows.selectExpr(*select_exprs)
        if regroup and table in self.buckets:
            output_df = output_df.repartition(self.buckets[table], table.key)
        elif regroup and table.partition != SINGLE_PARTITION_COLUMN:
            output_df = output_df.hint("rebalance", table.partition)
        return repeat_rows(output_df, COPIES) if COPIES in input_cols else output_df

    def _insert(self, table: Table, rows: DataFrame, overwrite: bool) -> None:
        rows.write.insertInto(self.full_name(table), overwrite=overwrite)
        # A streaming query writes through its own session, which leaves this session's cached file listing stale.
        if rows.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.full_name(table))

    def _partitions(
        self, table: Table, candidates: Iterable[date | str | None] | None = None
    ) -> set[str]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.full_name(table)}"
        ).collect()
        existing = {unquote(row[0].partition("=")[2]) for row in partition_rows}
        return (
            existing
            if candidates is None
            else existing
            & {NULL_PARTITION if value is None else str(value) for value in candidates}
        )

    def _drop_partitions(self, table: Table, values: Collection[str]) -> None:
        if values:
            literals = [
                "NULL" if value == NULL_PARTITION else quoted(value) for value in values
            ]
            specs = ", ".join(
                f"PARTITION ({table.partition} = {literal})" for literal in literals
            )
            self.spark.sql(
                f"ALTER TABLE {self.full_name(table)} DROP IF EXISTS {specs}"
            )
