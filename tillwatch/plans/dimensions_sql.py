"""DuckDB reference SQL for the dimension refresh queries."""

from tillwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    DIMENSIONS,
    MAX_LENGTHS,
    Dimension,
)


def source(dimension: Dimension) -> str:
    rename_clause = "" if dimension is CLIENTS else "RENAME (account AS account_num)"
    return f"(SELECT * {rename_clause} FROM src_{dimension.name})"


def too_long(dimension: Dimension) -> str:
    return " OR ".join(
        f"length({column}) > {MAX_LENGTHS[column]}"
        for column in dimension.columns
        if column in MAX_LENGTHS
    )


def _comparison_sql(dimension: Dimension) -> str:
    key = dimension.key
    reject_conditions = [
        "count(*) OVER same_key > 1",
        too_long(dimension),
        *[f"{column} IS NULL" for column in dimension.required],
    ]
    is_unchanged = " AND ".join(
        f"stored.{column} IS NOT DISTINCT FROM incoming.{column}"
        for column in dimension.tracked
    )
    return f"""
    SELECT {key} AS key_value, stored, incoming,
           CASE WHEN incoming.{key} IS NULL THEN 'absent' WHEN flawed THEN 'rejected'
                WHEN stored.{key} IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action
    FROM dim_{dimension.name} stored
    FULL JOIN (
        SELECT DISTINCT ON ({key}) *, {" OR ".join(reject_conditions)} AS flawed
        FROM (SELECT DISTINCT * FROM {source(dimension)} WHERE {key} IS NOT NULL)
        WINDOW same_key AS (PARTITION BY {key})
    ) incoming USING ({key})
    """


def _refreshed_dimension_sql(dimension: Dimension) -> str:
    tracked_exprs = ", ".join(
        f"if(action IN ('inserted', 'updated'), incoming.{column}, stored.{column}) AS {column}"
        for column in dimension.tracked
    )
    return f"""
    SELECT key_value AS {dimension.key}, {tracked_exprs},
           if(action = 'inserted', TIMESTAMP '2024-04-02 06:00:00', stored.create_dt) AS create_dt,
           if(action = 'updated', TIMESTAMP '2024-04-02 06:00:00', stored.update_dt) AS update_dt
    FROM ({_comparison_sql(dimension)})
    WHERE action = 'inserted' OR stored.{dimension.key} IS NOT NULL
    """


def with_refreshed_dimensions(statement: str) -> str:
    """Rewrite ``statement`` to read the refreshed dimensions instead of the stored ``dim_`` tables."""
    for dimension in DIMENSIONS:
        statement = statement.replace(
            f"dim_{dimension.name}", f"({_refreshed_dimension_sql(dimension)})"
        )
    return statement


REFRESHED_CARDS = _refreshed_dimension_sql(CARDS)
REFRESHED_ACCOUNTS = _refreshed_dimension_sql(ACCOUNTS)
REFRESHED_CLIENTS = _refreshed_dimension_sql(CLIENTS)

REFRESH_ACTIONS = " UNION ALL ".join(
    f"SELECT '{dimension.name}' AS dimension, key_value, action FROM ({_comparison_sql(dimension)})"
    for dimension in DIMENSIONS
)

CHANGED_FIELDS = " UNION ALL ".join(f"""
    SELECT '{dimension.name}' AS dimension, key_value, '{column}' AS column_name,
           stored.{column}::VARCHAR AS old_value, incoming.{column}::VARCHAR AS new_value
    FROM ({_comparison_sql(dimension)})
    WHERE action = 'updated' AND old_value IS DISTINCT FROM new_value
    """ for dimension in DIMENSIONS for column in dimension.tracked)

SOURCE_CONTROL_TOTALS = " UNION ALL ".join(f"""
    SELECT 'src_{dimension.name}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
           count(*) - count({column}) AS null_rows, count(DISTINCT {column}) AS distinct_values
    FROM {source(dimension)}
    """ for dimension in DIMENSIONS for column in dimension.columns)

REJECTED_SOURCE_ROWS = " UNION ALL ".join(f"""
    SELECT '{dimension.name}' AS dimension, {dimension.key} AS key_value,
           CASE WHEN key_value IS NULL THEN 'missing_key' WHEN count(DISTINCT line) > 1 THEN 'conflicting_rows'
                WHEN bool_or({too_long(dimension)}) THEN 'too_long' ELSE 'missing_value' END AS reason,
           count(*) AS source_rows
    FROM {source(dimension)} line
    WHERE {dimension.key} IS NULL OR {dimension.key} IN (SELECT key_value FROM ({_comparison_sql(dimension)}) WHERE action = 'rejected')
    GROUP BY {dimension.key}
    """ for dimension in DIMENSIONS)
