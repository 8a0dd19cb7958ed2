"""DuckDB reference SQL for the fact tables, the terminal history and their joins."""

TRANSACTION_FACT = """
SELECT DISTINCT ON (trans_id) trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_dt
FROM stg_transactions
WHERE trans_id IS NOT NULL
ORDER BY trans_id, file_dt, trans_date, card_num, oper_type, amt, oper_result, terminal
"""

BLACKLIST_FACT = """
SELECT passport_num, entry_dt, min(file_dt) AS first_file_dt
FROM stg_passport_blacklist
WHERE passport_num IS NOT NULL AND entry_dt IS NOT NULL
GROUP BY ALL
"""

TERMINAL_CHANGES = """
WITH kept AS (
    SELECT DISTINCT ON (terminal_id, file_dt) *, true AS listed
    FROM stg_terminals
    WHERE terminal_id IS NOT NULL
    ORDER BY terminal_id, file_dt, terminal_type, terminal_city, terminal_address
), compared AS (
    SELECT terminal_id, file_dt, listed,
           lag(listed) OVER past AS was_listed, count(listed) OVER past AS listings,
           lag(terminal_type) OVER past AS old_type, terminal_type AS new_type,
           lag(terminal_city) OVER past AS old_city, terminal_city AS new_city,
           lag(terminal_address) OVER past AS old_address, terminal_address AS new_address
    FROM (
        SELECT terminal_id, unnest((SELECT list(DISTINCT file_dt) FROM stg_terminals)) AS file_dt
        FROM (SELECT DISTINCT terminal_id FROM kept)
    ) LEFT JOIN kept USING (terminal_id, file_dt)
    WINDOW past AS (PARTITION BY terminal_id ORDER BY file_dt)
)
SELECT terminal_id, file_dt,
       CASE WHEN listed IS NULL THEN if(was_listed, 'vanished', NULL)
            WHEN listings = 1 THEN 'new'
            WHEN was_listed IS NULL THEN 'returned'
            WHEN (old_type, old_city, old_address) IS DISTINCT FROM (new_type, new_city, new_address)
                THEN 'changed'
       END AS change_type,
       old_type, old_city, old_address, new_type, new_city, new_address
FROM compared
WHERE change_type IS NOT NULL
"""

TERMINAL_HISTORY = f"""
SELECT terminal_id, new_type AS terminal_type, new_city AS terminal_city, new_address AS terminal_address,
       file_dt::TIMESTAMP AS effective_from,
       coalesce((lead(file_dt) OVER life - INTERVAL 1 SECOND)::VARCHAR, '5999-12-31 23:59:59') AS effective_to,
       if(lead(change_type) OVER life = 'vanished', 1, 0) AS deleted_flg
FROM ({TERMINAL_CHANGES})
WINDOW life AS (PARTITION BY terminal_id ORDER BY file_dt)
QUALIFY change_type != 'vanished'
"""

VERSIONS_OF_LATEST_SNAPSHOT = f"""
SELECT *,
       CASE (SELECT max(file_dt)::TIMESTAMP FROM stg_terminals)
            WHEN effective_from THEN 'opened'
            WHEN effective_to::TIMESTAMP + INTERVAL 1 SECOND THEN if(deleted_flg = 1, 'deleted', 'closed')
       END AS action
FROM ({TERMINAL_HISTORY})
WHERE action IS NOT NULL
"""

CURRENT_TERMINALS = f"""
SELECT * EXCLUDE (deleted_flg)
FROM (
    SELECT unnest([TIMESTAMP '2024-04-02 06:00:00', TIMESTAMP '2024-03-15 12:00:00']) AS as_of, *
    FROM ({TERMINAL_HISTORY})
)
WHERE deleted_flg = 0 AND as_of BETWEEN effective_from AND effective_to::TIMESTAMP
"""

CARD_HOLDERS = """
SELECT card_num, account_num, valid_to, client_id, passport_num AS passport, passport_valid_to,
       format('{} {} {}', last_name, first_name, ifnull(patronymic, '')) AS fio, phone
FROM dim_cards JOIN dim_accounts USING (account_num) JOIN dim_clients ON client = client_id
"""

TRANSACTIONS_WITH_HOLDER = f"""
SELECT trans_id, trans_date, holder.* FROM ({TRANSACTION_FACT}) JOIN ({CARD_HOLDERS}) holder USING (card_num)
"""

LOCATED_TRANSACTIONS = f"""
SELECT fact.*, terminal_type, terminal_city, effective_from, ifnull(terminal_city, '?') AS city
FROM ({TRANSACTION_FACT}) fact
LEFT JOIN (SELECT * FROM ({TERMINAL_HISTORY}) WHERE deleted_flg = 0)
    ON terminal = terminal_id AND trans_date BETWEEN effective_from AND effective_to::TIMESTAMP
"""

TRANSACTIONS_WITH_TERMINAL = f"""
SELECT trans_id, trans_date, card_num, terminal, terminal_type, terminal_city, effective_from
FROM ({LOCATED_TRANSACTIONS})
"""
