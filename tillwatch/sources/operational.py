"""Full extracts of the bank's operational card, account and client tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from tillwatch.operators.quality import require_columns
from tillwatch.schemas import DIMENSIONS, SOURCE_RENAMES, Dimension
from tillwatch.sources.database import Database

Sources = Mapping[Dimension, DataFrame]

# Matches keys that can be used as string literals in any SQL dialect without escaping.
_SAFE_LITERAL_PATTERN = re.compile(r"[A-Za-z0-9 _.-]+")


def conform_schema(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Conform an operational table to the warehouse column names and types, without cleaning its values."""
    return require_columns(
        df.withColumnsRenamed(SOURCE_RENAMES), dimension.columns, dimension.name
    )


def read_source_files(
    spark: SparkSession, pattern: str, file_format: str = "parquet", **options: str
) -> Sources:
    """Read the three tables from files, replacing ``{name}`` in ``pattern`` with cards, accounts or clients."""
    return {
        dimension: conform_schema(
            spark.read.load(
                _format_source_name(pattern, dimension), file_format, **options
            ),
            dimension,
        )
        for dimension in DIMENSIONS
    }


def read_source_tables(spark: SparkSession, pattern: str) -> Sources:
    """Read the three tables from the session's catalogs, using a ``pattern`` such as ``core.{name}``."""
    return {
        dimension: conform_schema(
            spark.table(_format_source_name(pattern, dimension)), dimension
        )
        for dimension in DIMENSIONS
    }


def read_source_database(database: Database, pattern: str = "public.{name}") -> Sources:
    """Read the three tables over JDBC, each in up to ``database.connections`` partitions of roughly equal size."""
    sources = {}
    for dimension in DIMENSIONS:
        table = _format_source_name(pattern, dimension)
        key_col = next(
            (old for old, new in SOURCE_RENAMES.items() if new == dimension.key),
            dimension.key,
        )
        df = database.select(
            f"SELECT * FROM {table}",
            _build_partition_predicates(database, table, key_col),
        )
        sources[dimension] = conform_schema(df, dimension)
    return sources


def _build_partition_predicates(
    database: Database, table: str, key_col: str
) -> list[str]:
    """Build range predicates covering each row exactly once. Bounds are computed in the database to match its collation."""
    ntile_sql = f"SELECT {key_col}, NTILE({database.connections}) OVER (ORDER BY {key_col}) AS tile FROM {table}"
    min_keys = sorted(
        database.select(
            f"SELECT tile, MIN({key_col}) AS bound FROM ({ntile_sql}) tiles GROUP BY tile"
        ).collect()
    )
    bounds = [
        f"'{bound}'"
        for _, bound in min_keys[1:]
        if bound is not None and _SAFE_LITERAL_PATTERN.fullmatch(str(bound))
    ]
    if not bounds:
        return ["1 = 1"]
    range_predicates = [
        f"{key_col} >= {lower} AND {key_col} < {upper}"
        for lower, upper in pairwise(bounds)
    ]
    return [
        f"({key_col} < {bounds[0]} OR {key_col} IS NULL)",
        *range_predicates,
        f"{key_col} >= {bounds[-1]}",
    ]


def _format_source_name(pattern: str, dimension: Dimension) -> str:
    return pattern.replace("{name}", dimension.name)
