"""DuckDB reference SQL for the fraud analyst queries."""

from tillwatch.fraud.rules import RULE_NAMES
from tillwatch.plans.activity_sql import ATTEMPTS, hop_pairs_sql
from tillwatch.plans.dimensions_sql import with_refreshed_dimensions
from tillwatch.plans.facts_sql import (
    BLACKLIST_FACT,
    CARD_HOLDERS,
    TERMINAL_HISTORY,
    TRANSACTION_FACT,
)
from tillwatch.plans.reports_sql import (
    FLAGGED_TRANSACTIONS,
    RULE_HITS,
    guessing_runs_sql,
)

DAILY_ALERT_SUMMARY = f"""
SELECT event_day, rule_name, ifnull(sum(alerts), 0)::BIGINT AS alerts, count(trans_id) AS flagged,
       count(DISTINCT client_id) AS holders, ifnull(sum(amt), 0) AS flagged_amt,
       count(trans_id) / any_value(traffic) AS flagged_share
FROM (
    SELECT trans_date::DATE AS event_day, count(*) AS traffic, unnest({list(RULE_NAMES)}) AS rule_name
    FROM ({TRANSACTION_FACT}) WHERE trans_date IS NOT NULL GROUP BY 1
) LEFT JOIN ({RULE_HITS}) USING (event_day, rule_name)
GROUP BY ALL
"""

CLIENT_QUEUE = f"""
SELECT event_day, client_id,
       (row_number() OVER (
           PARTITION BY event_day ORDER BY rules_tripped DESC, flagged DESC, flagged_amt DESC, client_id
       ))::INT AS queue_rank,
       fio, phone, rules_tripped, flagged, flagged_amt
FROM (
    SELECT event_day, client_id, fio, phone, count(DISTINCT rule_name)::INT AS rules_tripped,
           count(DISTINCT trans_id) AS flagged, ifnull(sum(amt) FILTER (hit_no = 1), 0) AS flagged_amt
    FROM (SELECT *, row_number() OVER (PARTITION BY trans_id) AS hit_no FROM ({RULE_HITS}))
    GROUP BY ALL
)
QUALIFY queue_rank <= 20
"""

ALERT_CASES = f"""
SELECT client_id, case_no, min(trans_date) AS opened_dt, max(trans_date) AS closed_dt, count(*) AS flagged,
       count(DISTINCT card_num) AS cards,
       sum(passport_alerts + account_alerts + city_alerts + guessing_alerts)::BIGINT AS alerts,
       ifnull(sum(amt), 0) AS flagged_amt
FROM (
    SELECT *, 1 + count(if(quiet, 1, NULL)) OVER (PARTITION BY client_id ORDER BY trans_date, trans_id) AS case_no
    FROM (
        SELECT *, trans_date - INTERVAL 24 HOUR
            > lag(trans_date) OVER (PARTITION BY client_id ORDER BY trans_date, trans_id) AS quiet
        FROM ({FLAGGED_TRANSACTIONS})
    )
)
GROUP BY ALL
"""

REVIEW_SAMPLE = f"""
SELECT event_day, rule_name, trans_id, count(*) OVER stratum AS stratum_size,
       stratum_size / least(stratum_size, 5) AS weight
FROM ({RULE_HITS})
WINDOW stratum AS (PARTITION BY event_day, rule_name)
QUALIFY row_number() OVER (stratum ORDER BY sha256(trans_id)) <= 5
"""

TERMINAL_RISK = f"""
SELECT *, rank() OVER (PARTITION BY city ORDER BY flagged DESC) AS city_rank
FROM (
    SELECT terminal, ifnull(terminal_city, '?') AS city, count(*) AS transactions, count(DISTINCT card_num) AS cards,
           avg(if(oper_result = 'REJECT', 1, 0)) AS reject_share, count(*) FILTER (alerts > 0) AS flagged
    FROM ({TRANSACTION_FACT})
    LEFT JOIN (SELECT trans_id, city_alerts + guessing_alerts AS alerts FROM ({FLAGGED_TRANSACTIONS})) USING (trans_id)
    LEFT JOIN (SELECT * FROM ({TERMINAL_HISTORY}) WHERE effective_to LIKE '5999%') ON terminal_id = terminal
    WHERE terminal IS NOT NULL
    GROUP BY ALL
)
"""

CITY_HOP_SWEEP = " UNION ALL ".join(f"""
    SELECT {minutes} AS within_minutes, count(*) AS alerts, count(DISTINCT second_id) AS flagged,
           count(DISTINCT card_num) AS cards, count(*) FILTER ('?' IN (first_city, second_city)) AS unknown_city_alerts
    FROM ({hop_pairs_sql(minutes)}) JOIN ({CARD_HOLDERS}) USING (card_num)
    WHERE same_day
    """ for minutes in (5, 15, 30, 60, 120, 240))

GUESSING_SWEEP = " UNION ALL ".join(f"""
    SELECT {attempts} AS min_attempts, {minutes} AS within_minutes, count(DISTINCT steps[-1].trans_id) AS runs,
           count(*) AS alerts, count(DISTINCT card_num) AS cards
    FROM ({guessing_runs_sql(attempts, minutes)})
    JOIN (SELECT card_num, trans_date AS run_end FROM ({ATTEMPTS})) USING (card_num, run_end)
    JOIN ({CARD_HOLDERS}) USING (card_num)
    """ for attempts in (3, 4, 5, 6) for minutes in (5, 10, 20, 40))

_CLIENT_ALERT_COUNTS = f"SELECT client_id, rule_name, sum(alerts)::BIGINT AS alerts FROM ({RULE_HITS}) GROUP BY ALL"

REFRESH_IMPACT = f"""
SELECT client_id, rule_name, ifnull(given.alerts, 0) AS alerts_before, ifnull(refreshed.alerts, 0) AS alerts_after
FROM ({_CLIENT_ALERT_COUNTS}) given FULL JOIN ({with_refreshed_dimensions(_CLIENT_ALERT_COUNTS)}) refreshed USING (client_id, rule_name)
WHERE alerts_before != alerts_after
"""

_CARD_DAY_HOPS = f"""
SELECT card_num, second_dt::DATE AS event_day, count(*) AS alerts FROM ({hop_pairs_sql(60)}) WHERE same_day GROUP BY ALL
"""

DELETION_IMPACT = f"""
SELECT card_num, event_day, client_id,
       ifnull(reported.alerts, 0) AS alerts_reported, ifnull(undeleted.alerts, 0) AS alerts_with_cities
FROM ({_CARD_DAY_HOPS}) reported
FULL JOIN ({_CARD_DAY_HOPS.replace("deleted_flg = 0", "true")}) undeleted USING (card_num, event_day)
JOIN ({CARD_HOLDERS}) USING (card_num)
WHERE alerts_reported != alerts_with_cities
"""

LATE_BLACKLIST_EXPOSURE = f"""
SELECT passport_num, entry_dt, first_file_dt, count(*) AS transactions, count(DISTINCT client_id) AS holders,
       ifnull(sum(amt), 0) AS total_amt
FROM ({TRANSACTION_FACT}) JOIN ({CARD_HOLDERS}) USING (card_num) JOIN ({BLACKLIST_FACT}) ON passport = passport_num
WHERE oper_result = 'SUCCESS' AND trans_date >= entry_dt AND trans_date < first_file_dt
GROUP BY ALL
"""

RULE_PRECISION = f"""
WITH fraud AS (SELECT trans_id, true AS reported FROM ({TRANSACTION_FACT}) SEMI JOIN chargebacks USING (trans_id))
SELECT rule_name, count(trans_id) AS flagged, count(reported) AS confirmed,
       (SELECT count(*) FROM fraud) - count(reported) AS missed,
       count(reported) / nullif(count(trans_id), 0) AS precision_rate,
       count(reported) / nullif((SELECT count(*) FROM fraud), 0) AS recall_rate
FROM (SELECT unnest({[*RULE_NAMES, "any"]}) AS rule_name)
LEFT JOIN (SELECT DISTINCT trans_id, unnest([rule_name, 'any']) AS rule_name FROM ({RULE_HITS})) USING (rule_name)
LEFT JOIN fraud USING (trans_id)
GROUP BY rule_name
"""

COMPROMISED_TERMINALS = f"""
SELECT terminal,
       count(DISTINCT card_num) FILTER (trans_date < struck AND trans_date >= struck - INTERVAL 168 HOUR) AS victims,
       count(DISTINCT card_num) AS cards, victims / cards AS victim_share
FROM ({ATTEMPTS})
LEFT JOIN (
    SELECT card_num, min(trans_date) AS struck FROM ({ATTEMPTS}) SEMI JOIN chargebacks USING (trans_id) GROUP BY 1
) USING (card_num)
WHERE terminal IS NOT NULL
GROUP BY terminal
HAVING victims > 0
"""
