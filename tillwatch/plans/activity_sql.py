"""DuckDB reference SQL for the card activity queries."""

from tillwatch.plans.facts_sql import (
    CARD_HOLDERS,
    LOCATED_TRANSACTIONS,
    TRANSACTION_FACT,
)

ATTEMPTS = f"SELECT * FROM ({TRANSACTION_FACT}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL"


def hop_pairs_sql(window_minutes: int) -> str:
    return f"""
    WITH uses AS MATERIALIZED ({LOCATED_TRANSACTIONS})
    SELECT *, first_dt::DATE = second_dt::DATE AS same_day
    FROM (SELECT card_num, trans_id AS first_id, trans_date AS first_dt, city AS first_city FROM uses)
    JOIN (SELECT card_num, trans_id AS second_id, trans_date AS second_dt, city AS second_city FROM uses)
        USING (card_num)
    WHERE first_city != second_city
      AND epoch_us(second_dt) - epoch_us(first_dt) BETWEEN 1 AND {window_minutes * 60_000_000}
    """


def _number_runs_sql(attempts_sql: str, partition_keys: str) -> str:
    window_spec = f"(PARTITION BY {partition_keys} ORDER BY trans_date, trans_id)"
    return f"""
    SELECT *, (sum(starts_run) OVER {window_spec})::BIGINT AS run_no
    FROM (
        SELECT *, before.amt AS prev_amt, before.oper_result AS prev_result,
               if(prev_result = 'REJECT' AND amt < prev_amt, 0, 1) AS starts_run
        FROM (SELECT *, lag(attempt) OVER {window_spec} AS before FROM ({attempts_sql}) attempt)
    )
    """


def daily_runs_sql(lookback_minutes: int) -> str:
    """Return SQL for each report day's runs, with their attempts collected in the ``steps`` list."""
    attempts_by_day_sql = f"""
    SELECT *, unnest(list_distinct([trans_date::DATE, (trans_date + INTERVAL {lookback_minutes} MINUTE)::DATE]))
        AS report_day
    FROM ({ATTEMPTS})
    """
    return f"""
    SELECT *, steps[1].trans_date AS run_start, steps[-1].trans_date AS run_end, len(steps) AS attempts
    FROM (
        SELECT report_day, card_num, list_sort(list(struct_pack(trans_date, trans_id, amt, oper_result))) AS steps
        FROM ({_number_runs_sql(attempts_by_day_sql, "card_num, report_day")})
        GROUP BY report_day, card_num, run_no
    )
    WHERE run_end::DATE = report_day
    """


CITY_HOP_PAIRS = f"""
SELECT first_id, second_id, card_num, first_dt, second_dt, first_city, second_city, same_day
FROM ({hop_pairs_sql(60)})
"""

NUMBERED_ATTEMPTS = f"""
SELECT trans_id, card_num, trans_date, prev_amt, prev_result, starts_run, run_no
FROM ({_number_runs_sql(ATTEMPTS, "card_num")})
"""

RUN_SUMMARIES = f"""
SELECT report_day, steps[1].trans_id AS first_id, card_num, run_start, run_end, attempts,
       len([step FOR step IN steps IF step.oper_result = 'REJECT']) AS rejects,
       sign(len([step FOR step IN steps IF step.oper_result = 'SUCCESS']))::INT AS has_success,
       steps[-1].oper_result AS last_result
FROM ({daily_runs_sql(20)})
WHERE attempts >= 2
"""

CARD_VELOCITY = f"""
SELECT trans_id, card_num, trans_date,
       count(if(oper_result = 'REJECT', 1, NULL))
           OVER (card RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS rejects_20m,
       count(*) OVER (card RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS count_1h,
       count(*) OVER (card RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS count_24h,
       ifnull(sum(if(oper_result = 'SUCCESS', amt, NULL))
           OVER (card RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS amt_24h,
       max(trans_date) OVER (card RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS previous_dt
FROM ({ATTEMPTS})
WINDOW card AS (PARTITION BY card_num ORDER BY trans_date)
"""

DAILY_TURNOVER = f"""
SELECT CASE grouping(event_day, city) WHEN 0 THEN 'city' WHEN 1 THEN 'day' ELSE 'all' END AS level,
       event_day, city, count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       count(DISTINCT card_num) AS cards, ifnull(sum(amt) FILTER (oper_result = 'SUCCESS'), 0) AS turnover
FROM (SELECT *, trans_date::DATE AS event_day FROM ({LOCATED_TRANSACTIONS}) WHERE trans_date IS NOT NULL)
GROUP BY ROLLUP (event_day, city)
"""

EXPIRING_DOCUMENTS = f"""
SELECT card_num, document, ends AS valid_to, client_id, phone,
       count(trans_id) AS transactions, max(trans_date) AS last_used
FROM (
    SELECT *, unnest(['account', 'passport']) AS document, unnest([valid_to, passport_valid_to]) AS ends
    FROM ({CARD_HOLDERS})
) LEFT JOIN ({TRANSACTION_FACT}) USING (card_num)
WHERE ends BETWEEN DATE '2024-04-02' AND DATE '2024-05-02'
GROUP BY ALL
"""
