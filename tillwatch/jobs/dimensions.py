"""Refresh the card, account and client dimensions from the operational tables."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.jobs.merging import to_merge_rejects
from tillwatch.operators import scd1
from tillwatch.operators.bags import union_all
from tillwatch.schemas import Dimension
from tillwatch.session import run_concurrently, written
from tillwatch.sources.operational import Sources
from tillwatch.warehouse import Warehouse, tables


def refresh_dimensions(
    warehouse: Warehouse, sources: Sources, now: datetime
) -> dict[Dimension, DataFrame]:
    """Upsert each dimension from its source and return the comparisons that were applied.

    All sources are read and validated before any dimension is written. If a write fails, the
    updated dimensions are rolled back. Unchanged dimensions are not rewritten.
    """
    spark = warehouse.spark

    def detect_changes(dimension: Dimension) -> tuple[DataFrame, bool]:
        existing_df = warehouse.read(tables.DIMENSION_TABLES[dimension])
        comparison_df = written(
            scd1.compare_with_source(existing_df, sources[dimension], dimension),
            "comparison",
        )
        return comparison_df, not comparison_df.filter(scd1.IS_CHANGED).isEmpty()

    results = dict(
        zip(
            sources,
            run_concurrently(
                spark, [partial(detect_changes, dimension) for dimension in sources]
            ),
        )
    )
    comparisons = {
        dimension: comparison_df for dimension, (comparison_df, _) in results.items()
    }
    updated_dimensions: list[Dimension] = []

    def upsert_dimension(dimension: Dimension) -> None:
        warehouse.replace(
            tables.DIMENSION_TABLES[dimension],
            scd1.apply_upserts(comparisons[dimension], dimension, now),
        )
        updated_dimensions.append(dimension)

    def quarantine_rejects() -> None:
        rejects_df = union_all(
            to_merge_rejects(
                scd1.get_rejected_rows(comparison_df, sources[dimension], dimension),
                dimension.name,
            )
            for dimension, comparison_df in comparisons.items()
        )
        warehouse.replace(
            tables.MERGE_REJECTS, rejects_df, [dimension.name for dimension in sources]
        )

    upsert_tasks = [
        partial(upsert_dimension, dimension)
        for dimension, (_, has_changes) in results.items()
        if has_changes
    ]
    try:
        run_concurrently(spark, [*upsert_tasks, quarantine_rejects])
    except Exception:
        for dimension in updated_dimensions:
            warehouse.replace(
                tables.DIMENSION_TABLES[dimension],
                scd1.get_original_rows(comparisons[dimension], dimension),
            )
        raise
    return comparisons


def summarize_refresh(
    warehouse: Warehouse, sources: Sources, comparisons: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Count source rows, keys per action and stored rows for each ``dimension`` of a completed refresh."""
    actions = ["inserted", "updated", "unchanged", "rejected", "absent"]
    count_dfs = []
    for dimension, comparison_df in comparisons.items():
        name_expr = f"'{dimension.name}' AS dimension"
        null_key_count_expr = f"count_if({dimension.key} IS NULL) AS keyless_rows"
        count_dfs += [
            sources[dimension].selectExpr(
                name_expr, "count(*) AS source_rows", null_key_count_expr
            ),
            comparison_df.selectExpr(
                name_expr,
                *[f"count_if(action = '{action}') AS {action}" for action in actions],
            ),
            warehouse.read(tables.DIMENSION_TABLES[dimension]).selectExpr(
                name_expr, "count(*) AS stored_rows"
            ),
        ]
    counts_df = union_all(count_dfs)
    return counts_df.groupBy("dimension").agg(
        *[F.sum(column).alias(column) for column in counts_df.columns[1:]]
    )


def land_sources(warehouse: Warehouse, sources: Sources) -> Sources:
    """Overwrite the landing tables with copies of the operational tables and return the copies.

    Refreshing from the copies means that the live database is read only once.
    """
    landing_tables = {
        dimension: tables.LANDING_TABLES[dimension] for dimension in sources
    }
    warehouse.create(landing_tables.values())
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.replace, landing_tables[dimension], df)
            for dimension, df in sources.items()
        ],
    )
    return {
        dimension: warehouse.rows(table) for dimension, table in landing_tables.items()
    }
