"""DuckDB reference SQL for the fraud rules and the report."""

from tillwatch.fraud.rules import RULE_LABELS
from tillwatch.plans.activity_sql import ATTEMPTS, CITY_HOP_PAIRS, daily_runs_sql
from tillwatch.plans.facts_sql import BLACKLIST_FACT, CARD_HOLDERS


def guessing_runs_sql(min_attempts: int = 4, within_minutes: int = 20) -> str:
    return f"""
    SELECT * FROM ({daily_runs_sql(within_minutes)})
    WHERE attempts >= {min_attempts} AND steps[-1].oper_result = 'SUCCESS'
      AND run_end <= run_start + INTERVAL {within_minutes} MINUTE
    """


FLAGGED_TRANSACTIONS = f"""
WITH entries AS MATERIALIZED ({BLACKLIST_FACT}),
     hops AS MATERIALIZED ({CITY_HOP_PAIRS}),
     guesses AS MATERIALIZED ({guessing_runs_sql()})
SELECT * FROM (
    SELECT trans_id, trans_date, card_num, terminal, amt, client_id,
           greatest(
               (SELECT count(*) FROM entries WHERE passport_num = passport AND entry_dt <= trans_date),
               if(trans_date::DATE > passport_valid_to, 1, 0)
           ) AS passport_alerts,
           if(trans_date::DATE > valid_to, 1, 0)::BIGINT AS account_alerts,
           (SELECT count(*) FROM hops WHERE second_id = trans_id AND same_day) AS city_alerts,
           (SELECT count(*) FROM guesses WHERE guesses.card_num = judged.card_num AND run_end = trans_date)
               AS guessing_alerts
    FROM ({ATTEMPTS}) judged JOIN ({CARD_HOLDERS}) USING (card_num)
)
WHERE passport_alerts + account_alerts + city_alerts + guessing_alerts > 0
"""

RULE_HITS = f"""
SELECT * FROM (
    SELECT flagged.*, trans_date::DATE AS event_day, passport, fio, phone,
           unnest({list(RULE_LABELS)}) AS rule_name, unnest({list(RULE_LABELS.values())}) AS event_type,
           unnest([passport_alerts, account_alerts, city_alerts, guessing_alerts]) AS alerts
    FROM ({FLAGGED_TRANSACTIONS}) flagged JOIN ({CARD_HOLDERS}) USING (card_num)
)
WHERE alerts > 0
"""

FRAUD_REPORT = f"""
SELECT trans_date AS event_dt, passport, fio, phone, event_type, TIMESTAMP '2024-04-02 06:00:00' AS report_dt
FROM (SELECT *, unnest(range(alerts)) FROM ({RULE_HITS}))
"""

PASSPORT_ALERTS = f"{FRAUD_REPORT} WHERE rule_name = 'passport'"
ACCOUNT_ALERTS = f"{FRAUD_REPORT} WHERE rule_name = 'account'"
CITY_HOP_ALERTS = f"{FRAUD_REPORT} WHERE rule_name = 'city'"
GUESSING_ALERTS = f"{FRAUD_REPORT} WHERE rule_name = 'guessing'"
