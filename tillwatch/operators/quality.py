"""Table-level data quality checks that take the place of database constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rows import any_null, any_too_long


def require_columns(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select and cast the columns in ``schema``, in order. Raise ``ValueError`` if any are missing."""
    actual_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in schema if name not in actual_cols]
    if missing_cols:
        raise ValueError(f"{table_name} lacks the columns: {', '.join(missing_cols)}")
    return df.selectExpr(
        *[
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in schema.items()
        ]
    )


def count_constraint_violations(
    df: DataFrame,
    key_cols: Sequence[str],
    value_cols: Sequence[str],
    required_cols: Sequence[str] = (),
    length_limited_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row with counts of primary key, not-null and maximum length violations.

    A duplicate key also counts as conflicting if its rows differ in any of ``value_cols``.
    """
    value_struct = F.struct(*value_cols) if value_cols else F.lit(0)
    key_stats_df = df.groupBy(*key_cols).agg(
        F.count("*").alias("copies"),
        (F.min(value_struct) != F.max(value_struct)).alias("conflicting"),
        F.count_if(any_null(required_cols)).alias("null_required"),
        F.count_if(any_too_long(length_limited_cols)).alias("too_long"),
    )
    return key_stats_df.withColumn("keyless", any_null(key_cols)).selectExpr(
        "zeroifnull(sum(copies)) AS total_rows",
        "zeroifnull(sum(copies) FILTER (WHERE keyless)) AS null_keys",
        "count_if(NOT keyless AND copies > 1) AS repeated_keys",
        "count_if(NOT keyless AND conflicting) AS conflicting_keys",
        "zeroifnull(sum(null_required)) AS null_required",
        "zeroifnull(sum(too_long)) AS too_long",
    )


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return one row per column with the table's row count and the column's null and distinct counts."""
    stats_exprs = [
        f"""struct('{name}' AS column_name, count(*) AS total_rows,
            count_if({name} IS NULL) AS null_rows, count(DISTINCT {name}) AS distinct_values)"""
        for name in df.columns
    ]
    return df.selectExpr(f"array({', '.join(stats_exprs)}) AS totals").select(
        F.inline("totals")
    )
