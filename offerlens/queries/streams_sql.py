"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from offerlens.queries.cohorts_sql import WINDOW_SPEND
from offerlens.queries.lifecycle_sql import MATCH_COMPLETIONS
from offerlens.queries.preparation_sql import CLEAN_EVENTS, INGEST_EVENTS

STREAM_OFFER_LIFECYCLE = MATCH_COMPLETIONS
STREAM_WINDOW_SPEND = WINDOW_SPEND

STREAM_EVENT_INGEST = f"""
SELECT file_name, count(transaction_id) AS n_accepted,
       count(*) - count(transaction_id) AS n_rejected,
       count(transaction_id) FILTER (account_id IS NULL OR time_since_test_start IS NULL)
           AS n_incomplete
FROM event_json_lines LEFT JOIN ({INGEST_EVENTS}) ON transaction_id = line_id GROUP BY file_name"""

STREAM_DAILY_TOTALS = f"""
SELECT floor(e.time_since_test_start)::BIGINT AS day, e.event, count(*) AS n_events,
       count(*) FILTER (load_day > floor(e.time_since_test_start)) AS n_late,
       coalesce(sum(transaction_amount::DECIMAL(38, 9)), 0)::DOUBLE AS total_amount,
       coalesce(sum(offer_reward::DECIMAL(38, 9)), 0)::DOUBLE AS total_reward
FROM ({CLEAN_EVENTS}) e JOIN campaign_log ON record_id = transaction_id
WHERE e.time_since_test_start IS NOT NULL GROUP BY ALL"""

STREAM_ACCOUNT_ACTIVITY = f"""
SELECT account_id, count(*) AS n_events, min(time_since_test_start) AS first_time,
       max(time_since_test_start) AS last_time,
       coalesce(round(sum(transaction_amount::DECIMAL(38, 9)) FILTER (event = 'transaction'), 2),
                0)::DOUBLE AS total_spend,
       last(offer_id ORDER BY time_since_test_start, transaction_id)
           FILTER (event = 'offer received' AND time_since_test_start IS NOT NULL) AS last_offer_id
FROM ({CLEAN_EVENTS}) WHERE account_id IS NOT NULL GROUP BY account_id"""
