"""Type 1 slowly changing dimensions (SCD1), which keep only the latest values for each key."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.rows import any_null, any_too_long, is_distinct_from
from tillwatch.functions.temporal import instant
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import Dimension

IS_CHANGED = "action IN ('inserted', 'updated')"


def compare_with_source(
    target_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return one row per key in the target or source, with its ``old`` and ``new`` values and merge ``action``.

    The action is 'absent' (not in the source), 'rejected' (with a ``reason``), 'inserted', 'updated'
    or 'unchanged'. Identical source rows are deduplicated, and source rows with a null key are dropped.
    """
    key = dimension.key
    value_struct = F.struct(*dimension.tracked)
    reject_reason = (
        F.when(F.min(value_struct) != F.max(value_struct), "conflicting_rows")
        .when(F.bool_or(any_too_long(dimension.columns)), "too_long")
        .when(F.bool_or(any_null(dimension.required)), "missing_value")
    )
    incoming_df = (
        source_df.dropna(subset=key)
        .groupBy(key)
        .agg(F.min(value_struct).alias("new"), reject_reason.alias("reason"))
    )
    current_df = target_df.select(
        key, value_struct.alias("old"), "create_dt", "update_dt"
    )
    action = (
        F.when(F.isnull("new"), "absent")
        .when(F.isnotnull("reason"), "rejected")
        .when(F.isnull("old"), "inserted")
        .when(is_distinct_from("old", "new"), "updated")
        .otherwise("unchanged")
    )
    return current_df.join(incoming_df, key, "full").withColumn("action", action)


def apply_upserts(
    comparison_df: DataFrame, dimension: Dimension, now: datetime
) -> DataFrame:
    """Return the dimension with the comparison's inserts and updates applied. Keys are never deleted."""
    action, load_ts = F.col("action"), instant(now)
    return (
        comparison_df.withColumn("kept", F.expr(f"IF({IS_CHANGED}, new, old)"))
        .filter("kept IS NOT NULL")
        .select(
            dimension.key,
            "kept.*",
            F.when(action == "inserted", load_ts)
            .otherwise(F.col("create_dt"))
            .alias("create_dt"),
            F.when(action == "updated", load_ts)
            .otherwise(F.col("update_dt"))
            .alias("update_dt"),
        )
    )


def get_original_rows(comparison_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the dimension rows as they were at the time of the comparison."""
    return comparison_df.filter("old IS NOT NULL").select(
        dimension.key, "old.*", "create_dt", "update_dt"
    )


def get_rejected_rows(
    comparison_df: DataFrame, source_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the source rows that cannot be merged, each with its rejection ``reason``."""
    null_key_df = source_df.filter(F.isnull(dimension.key)).withColumn(
        "reason", F.lit("missing_key")
    )
    rejected_keys_df = comparison_df.filter("action = 'rejected'").select(
        dimension.key, "reason"
    )
    return null_key_df.unionByName(
        lookup_join(source_df, rejected_keys_df, dimension.key, selective=True)
    )


def get_changed_fields(comparison_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per updated field, with its old and new values as strings."""
    stack_args = ", ".join(
        f"'{name}', CAST(old.{name} AS STRING), CAST(new.{name} AS STRING)"
        for name in dimension.tracked
    )
    return (
        comparison_df.filter("action = 'updated'")
        .selectExpr(
            dimension.key,
            f"stack({len(dimension.tracked)}, {stack_args}) AS (column_name, old_value, new_value)",
        )
        .filter(is_distinct_from("old_value", "new_value"))
    )
