"""Warehouse maintenance: migrate existing tables, build a table inventory, or reset for a full reload."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillwatch.jobs import merging
from tillwatch.operators.bags import union_all
from tillwatch.operators.sizing import is_small
from tillwatch.schemas import Feed
from tillwatch.session import run_concurrently
from tillwatch.warehouse import Table, Warehouse, tables


def migrate_warehouse(
    warehouse: Warehouse,
    tables_to_copy: Mapping[Table, DataFrame],
    staged_by_feed: Mapping[Feed, DataFrame] | None = None,
) -> None:
    """Migrate from another system: write ``tables_to_copy`` unchanged and build facts from ``staged_by_feed``."""
    merge_tasks = [
        partial(merging.MERGE_FUNCTIONS[feed], warehouse, df)
        for feed, df in (staged_by_feed or {}).items()
    ]
    copy_tasks = [
        partial(warehouse.replace, table, df, regroup=is_small(df))
        for table, df in tables_to_copy.items()
    ]
    run_concurrently(warehouse.spark, [*merge_tasks, *copy_tasks])


def reset(warehouse: Warehouse) -> None:
    """Truncate the business tables for a full reload, keeping table definitions, quarantine tables and the archive."""
    for table in (tables.TRANSACTION_IDS, *tables.CORE_TABLES, tables.MERGED_SNAPSHOTS):
        warehouse.truncate(table)


def build_table_inventory(
    warehouse: Warehouse, tables_to_count: Iterable[Table] = tables.CORE_TABLES
) -> DataFrame:
    """Return the ``name``, ``layer``, ``kind`` and ``row_count`` of each table and the current terminals view."""
    relations = [
        (table.name, table.layer, "table", warehouse.read(table))
        for table in tables_to_count
    ]
    view_df = warehouse.spark.table(warehouse.view_name)
    relations.append(
        (tables.CURRENT_TERMINALS_VIEW, tables.TERMINAL_HISTORY.layer, "view", view_df)
    )
    return union_all(
        df.selectExpr(
            f"'{name}' AS name",
            f"'{layer}' AS layer",
            f"'{kind}' AS kind",
            "count(*) AS row_count",
        )
        for name, layer, kind, df in relations
    )
