"""Track the changes a job makes to the warehouse, without reading unmodified partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.bags import union_all
from tillwatch.warehouse.catalog import NULL_PARTITION, Warehouse
from tillwatch.warehouse.tables import SINGLE_PARTITION_COLUMN, Table


class ChangeTrackingWarehouse(Warehouse):
    """Wraps ``warehouse`` and snapshots each partition of ``tracked_tables`` before it is first modified.

    ``materialize`` persists a snapshot in the same way as ``written``, in a scope that outlives the job.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        tracked_tables: Collection[Table],
        materialize: Callable[[DataFrame, str], DataFrame],
    ) -> None:
        super().__init__(warehouse.spark, warehouse.root, warehouse.name)
        self.buckets = warehouse.buckets
        self._keep = materialize
        self._untouched = {table: self._partitions(table) for table in tracked_tables}
        self._copies: dict[Table, list[DataFrame]] = {
            table: [] for table in tracked_tables
        }

    def before(self, table: Table) -> DataFrame:
        """Return the original rows of the modified partitions, with business columns only."""
        return union_all(self._copies[table] or [self._rows_in(table, ())])

    def after(self, table: Table) -> DataFrame:
        """Return the current rows of the modified partitions, with business columns only."""
        return self._rows_in(table, self._partitions(table) - self._untouched[table])

    def append(self, table: Table, rows: DataFrame, regroup: bool = True) -> None:
        self._copy(table, None)
        super().append(table, rows, regroup)

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Iterable[date | str | None] | None = None,
        regroup: bool = True,
    ) -> None:
        partitions = None if partitions is None else list(partitions)
        self._copy(table, partitions)
        super().replace(table, rows, partitions, regroup)

    def _drop_partitions(self, table: Table, values: Collection[str]) -> None:
        self._copy(table, values)
        super()._drop_partitions(table, values)

    def _copy(
        self, table: Table, partitions: Iterable[date | str | None] | None
    ) -> None:
        if self._untouched.get(table) and (
            partitions_to_copy := self._untouched[table]
            & self._partitions(table, partitions)
        ):
            self._copies[table].append(
                self._keep(self._rows_in(table, partitions_to_copy), "stock")
            )
            self._untouched[table] -= partitions_to_copy

    def _rows_in(self, table: Table, partitions: Collection[str]) -> DataFrame:
        partition_value = (
            F.lit("0")
            if table.partition == SINGLE_PARTITION_COLUMN
            else F.col(table.partition).cast("string")
        )
        partition_filter = F.coalesce(partition_value, F.lit(NULL_PARTITION)).isin(
            sorted(partitions)
        )
        return self.read(table).filter(partition_filter).select(*table.columns)
