"""DuckDB reference SQL for the audit queries."""

from tillwatch.plans.dimensions_sql import source, too_long
from tillwatch.plans.facts_sql import TRANSACTION_FACT
from tillwatch.schemas import ACCOUNTS, CARDS, CLIENTS, FEEDS, TRANSACTIONS


def _violations_sql(
    table_name: str,
    relation: str,
    key_cols: str,
    has_null_required: str = "false",
    overlong: str = "false",
) -> str:
    has_null_key = " OR ".join(f"{column} IS NULL" for column in key_cols.split(", "))
    duplicate_keys_clause = (
        f"WHERE NOT ({has_null_key}) GROUP BY {key_cols} HAVING count(*) > 1"
    )
    return f"""
    SELECT '{table_name}' AS table_name, count(*) AS total_rows, count(*) FILTER ({has_null_key}) AS null_keys,
           (SELECT count(*) FROM (SELECT 1 FROM {relation} {duplicate_keys_clause})) AS repeated_keys,
           (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM {relation}) {duplicate_keys_clause})) AS conflicting_keys,
           count(*) FILTER ({has_null_required}) AS null_required, count(*) FILTER ({overlong}) AS too_long
    FROM {relation}
    """


def _staging_violations_sql(
    table_name: str, key_cols: str, ignored: str = "file_dt, filename"
) -> str:
    return _violations_sql(
        table_name, f"(SELECT * EXCLUDE ({ignored}) FROM {table_name})", key_cols
    )


CONSTRAINT_VIOLATIONS = " UNION ALL ".join(
    [
        _violations_sql(
            "src_cards",
            source(CARDS),
            "card_num",
            "account_num IS NULL",
            too_long(CARDS),
        ),
        _violations_sql(
            "src_accounts", source(ACCOUNTS), "account_num", overlong=too_long(ACCOUNTS)
        ),
        _violations_sql(
            "src_clients", source(CLIENTS), "client_id", overlong=too_long(CLIENTS)
        ),
        _staging_violations_sql("stg_transactions", "trans_id"),
        _staging_violations_sql(
            "stg_terminals", "terminal_id, file_dt", ignored="filename"
        ),
        _staging_violations_sql("stg_passport_blacklist", "passport_num, entry_dt"),
    ]
)

_STAGED_DAYS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS source_name, file_dt, count(*) AS staged, count(DISTINCT line) AS different
        FROM stg_{feed.name} line GROUP BY ALL"""
    for feed in FEEDS
)

LOAD_RECONCILIATION = f"""
WITH days AS ({_STAGED_DAYS}), calendar AS (
    SELECT unnest(generate_series(min(file_dt), max(file_dt), INTERVAL 1 DAY))::DATE AS file_dt
    FROM (SELECT file_dt FROM days UNION SELECT file_dt FROM meta_load_files)
)
SELECT source_name, file_dt, ifnull(staged, 0) AS staged_rows, ifnull(different, 0) AS distinct_rows,
       CASE WHEN recorded AND staged > 0 THEN 'ok' WHEN recorded THEN 'empty'
            WHEN staged > 0 THEN 'unrecorded' ELSE 'missing' END AS state
FROM (SELECT file_dt, unnest({[feed.name for feed in FEEDS]}) AS source_name FROM calendar)
LEFT JOIN days USING (source_name, file_dt)
LEFT JOIN (SELECT DISTINCT source_name, file_dt, true AS recorded FROM meta_load_files) USING (source_name, file_dt)
"""

ARRIVAL_CURVE = f"""
SELECT *, sum(transactions) OVER (PARTITION BY event_day ORDER BY file_dt)
    / sum(transactions) OVER (PARTITION BY event_day) AS arrived_share
FROM (
    SELECT trans_date::DATE AS event_day, file_dt, (file_dt - trans_date::DATE)::INT AS lag_days,
           count(*) AS transactions, ifnull(sum(amt), 0) AS total_amt
    FROM ({TRANSACTION_FACT}) WHERE trans_date IS NOT NULL GROUP BY ALL
)
"""

_CHANGE_CONDITIONS = {
    column: f"other.{column} IS DISTINCT FROM kept.{column}"
    for column in TRANSACTIONS.values
}
_CHANGED_COLUMN_NAMES = ", ".join(
    f"if(bool_or({condition}), '{column}', NULL)"
    for column, condition in _CHANGE_CONDITIONS.items()
)

IGNORED_CORRECTIONS = f"""
SELECT trans_id, kept.file_dt AS kept_file_dt, kept.amt AS kept_amt, count(*) AS other_versions,
       max(last_sent) AS last_file_dt, concat_ws(',', {_CHANGED_COLUMN_NAMES}) AS changed_columns
FROM ({TRANSACTION_FACT}) kept
JOIN (SELECT * EXCLUDE (file_dt, filename), max(file_dt) AS last_sent FROM stg_transactions GROUP BY ALL) other
    USING (trans_id)
WHERE {" OR ".join(_CHANGE_CONDITIONS.values())}
GROUP BY ALL
"""

UNLINKED_TRANSACTIONS = f"""
SELECT trans_id, trans_date, card_num, amt,
       CASE WHEN card_num IS NULL THEN 'no_card_num' WHEN dim_cards.card_num IS NULL THEN 'card'
            WHEN dim_accounts.account_num IS NULL THEN 'account' ELSE 'client' END AS broken_link,
       broken_link = 'card' AND trim(card_num, ' ') IN (SELECT card_num FROM dim_cards) AS padded
FROM ({TRANSACTION_FACT})
LEFT JOIN dim_cards USING (card_num)
LEFT JOIN dim_accounts USING (account_num)
LEFT JOIN dim_clients ON client = client_id
WHERE client_id IS NULL
"""
