"""Queries for the card, account and client dimensions and their operational source tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import dimensions as jobs
from tillwatch.operators import scd1
from tillwatch.operators.bags import union_all
from tillwatch.operators.quality import compute_control_totals
from tillwatch.plans.dataset import RUN_TIME, Dataset
from tillwatch.schemas import ACCOUNTS, CARDS, CLIENTS, DIMENSIONS, Dimension
from tillwatch.warehouse import Warehouse, tables


def refresh_dimensions(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Refresh all three stored dimensions and return the merge action for each key."""
    dataset = Dataset(spark, data_dir)
    warehouse = dataset.warehouse(
        tables.DIMENSION_TABLES.values(), empty=[tables.MERGE_REJECTS]
    )
    comparisons = jobs.refresh_dimensions(warehouse, dataset.sources, now)
    return union_all(
        _select_with_dimension_key(df, dimension, "action")
        for dimension, df in comparisons.items()
    )


def refresh_cards(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the card dimension, overwriting changed accounts, and return the stored table."""
    return _refresh_and_read_dimension(Dataset(spark, data_dir), CARDS, now)


def refresh_accounts(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the account dimension, overwriting changed end dates and owners, and return the stored table."""
    return _refresh_and_read_dimension(Dataset(spark, data_dir), ACCOUNTS, now)


def refresh_clients(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Upsert the client dimension, overwriting changed personal details, and return the stored table."""
    return _refresh_and_read_dimension(Dataset(spark, data_dir), CLIENTS, now)


def dimension_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every field a refresh overwrites, since SCD Type 1 keeps no history."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        _select_with_dimension_key(
            scd1.get_changed_fields(dataset.comparison(dimension), dimension),
            dimension,
            "column_name",
            "old_value",
            "new_value",
        )
        for dimension in DIMENSIONS
    )


def rejected_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys a refresh rejects, each with its reason and row count, for the source owners to fix."""
    dataset = Dataset(spark, data_dir)
    rejects = union_all(
        _select_with_dimension_key(
            scd1.get_rejected_rows(dataset.comparison(dimension), source_df, dimension),
            dimension,
            "reason",
        )
        for dimension, source_df in dataset.sources.items()
    )
    return (
        rejects.groupBy(*rejects.columns)
        .count()
        .withColumnRenamed("count", "source_rows")
    )


def extract_source_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the source tables to a landing area and return control totals for the copies."""
    landed_tables = jobs.land_sources(
        Warehouse.scratch(spark), Dataset(spark, data_dir).sources
    )
    return union_all(
        compute_control_totals(df).selectExpr(
            f"'{tables.LANDING_TABLES[dimension].name}' AS table_name", "*"
        )
        for dimension, df in landed_tables.items()
    )


def _refresh_and_read_dimension(
    dataset: Dataset, dimension: Dimension, now: datetime
) -> DataFrame:
    warehouse = dataset.warehouse(
        [tables.DIMENSION_TABLES[dimension]], empty=[tables.MERGE_REJECTS]
    )
    jobs.refresh_dimensions(warehouse, {dimension: dataset.source(dimension)}, now)
    return warehouse.rows(tables.DIMENSION_TABLES[dimension])


def _select_with_dimension_key(
    df: DataFrame, dimension: Dimension, *columns: str
) -> DataFrame:
    return df.selectExpr(
        f"'{dimension.name}' AS dimension", f"{dimension.key} AS key_value", *columns
    )
