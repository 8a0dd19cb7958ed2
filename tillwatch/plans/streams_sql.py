"""DuckDB reference SQL for the final output of the streaming jobs after all input is processed."""

from tillwatch.plans.activity_sql import CITY_HOP_PAIRS
from tillwatch.plans.facts_sql import (
    BLACKLIST_FACT,
    CARD_HOLDERS,
    TRANSACTION_FACT,
    TRANSACTIONS_WITH_HOLDER,
)
from tillwatch.plans.reports_sql import guessing_runs_sql

FACT_WITH_DELIVERIES = f"""
SELECT * FROM ({TRANSACTION_FACT})
JOIN (SELECT trans_id, count(*) AS deliveries FROM stg_transactions GROUP BY 1) USING (trans_id)
"""

DOCUMENT_ALERTS = f"""
SELECT trans_id, trans_date AS event_dt, client_id, (trans_date::DATE > valid_to) IS TRUE AS account_expired,
       (trans_date::DATE > passport_valid_to) IS TRUE AS passport_expired, count(entry_dt) AS blacklist_entries
FROM ({TRANSACTIONS_WITH_HOLDER}) LEFT JOIN ({BLACKLIST_FACT}) ON passport = passport_num AND entry_dt <= trans_date
GROUP BY 1, 2, 3, 4, 5
HAVING account_expired OR passport_expired OR blacklist_entries > 0
"""

HOPS_WITH_FIRST_PARTNER = f"""
SELECT second_id AS trans_id, card_num, second_dt AS event_dt, second_city AS city, client_id,
       count(*) AS partners, min(first_dt) AS first_partner_dt
FROM ({CITY_HOP_PAIRS}) JOIN ({CARD_HOLDERS}) USING (card_num)
WHERE same_day
GROUP BY ALL
"""

GUESSING_RUNS = f"""
SELECT steps[-1].trans_id AS trans_id, card_num, client_id, run_start, run_end, attempts,
       steps[1].amt AS first_amt, steps[-1].amt AS last_amt
FROM ({guessing_runs_sql()}) JOIN ({CARD_HOLDERS}) USING (card_num)
"""

REJECTION_BURSTS = f"""
SELECT terminal, window_start, count(*) AS transactions, count(*) FILTER (oper_result = 'REJECT') AS rejects,
       ifnull(sum(amt) FILTER (oper_result = 'REJECT'), 0) AS rejected_amt
FROM (
    SELECT *, time_bucket(INTERVAL 10 MINUTE, trans_date) - to_minutes(unnest([0, 10])) AS window_start
    FROM ({TRANSACTION_FACT})
    WHERE terminal IS NOT NULL AND trans_date IS NOT NULL
)
GROUP BY ALL
HAVING rejects >= 3
"""
