"""DuckDB SQL for the report queries."""

from offerlens.queries.cohorts_sql import SPEND
from offerlens.queries.lifecycle_sql import WITH_LIFECYCLE
from offerlens.queries.preparation_sql import CLEAN_EVENTS, SIGN_UP_DATE, TYPED_INPUTS

# DuckDB sorts null list elements last. To sort them first, map them to '' and prefix the rest.
SORTED_CATALOG = """
SELECT id AS offer_id,
       row_number() OVER (ORDER BY offer_type NULLS FIRST,
                          [coalesce('+' || name, '') FOR name IN channels] NULLS FIRST, id)
           AS position,
       offer_type, channels, duration, min_value, discount_value
FROM offer_catalog"""

REGISTRATION_RANGE = f"""
SELECT min({SIGN_UP_DATE}) AS first_registered_on, max({SIGN_UP_DATE}) AS last_registered_on
FROM account_profiles"""

AGE_COUNTS = (
    "SELECT age, count(DISTINCT id) AS n_accounts FROM account_profiles GROUP BY ALL"
)
GENDER_COUNTS = (
    "SELECT gender, count(DISTINCT id) AS n_accounts FROM account_profiles GROUP BY ALL"
)

MISSING_PATTERNS = """
SELECT age = 118 AS age_is_118, credit_card_limit IS NULL AS limit_is_null,
       gender IS NULL AS gender_is_null, count(DISTINCT id) AS n_accounts
FROM account_profiles GROUP BY ALL"""

ACCOUNT_ACTIVITY = f"""
SELECT account_id, count(*) AS n_events, min(time_since_test_start) AS first_time,
       max(time_since_test_start) AS last_time
FROM ({CLEAN_EVENTS}) GROUP BY ALL"""

OFFER_KEY_COVERAGE = f"""WITH {TYPED_INPUTS}
SELECT count(DISTINCT offer_id) AS n_offer_ids, count(DISTINCT log.offer_id) AS in_transactions,
       count(DISTINCT offers.offer_id) AS in_offers
FROM log FULL JOIN offers USING (offer_id)"""

ACCOUNT_KEY_COVERAGE = f"""WITH {TYPED_INPUTS}
SELECT count(DISTINCT account_id) AS n_account_ids,
       count(DISTINCT log.account_id) AS in_transactions,
       count(DISTINCT profiles.account_id) AS in_profile
FROM log FULL JOIN profiles USING (account_id)"""

REPEATED_EVENTS = f"""
SELECT min(transaction_id) AS transaction_id, * EXCLUDE (transaction_id), count(*) AS n_copies
FROM ({CLEAN_EVENTS}) GROUP BY ALL HAVING count(*) > 1"""

ORPHAN_EVENTS = f"""{WITH_LIFECYCLE}
SELECT transaction_id, account_id, event, offer_id, time_since_test_start FROM log
WHERE event IN ('offer viewed', 'offer completed')
  AND transaction_id NOT IN (SELECT id FROM views UNION ALL SELECT id FROM completions)"""

MATCH_LOSS = f"""{WITH_LIFECYCLE}
SELECT log.event, count(*) AS n_events, count(orphan.transaction_id) AS loss_transactions,
       loss_transactions / (SELECT nullif(count(*), 0) FROM matches) AS pct
FROM log LEFT JOIN ({ORPHAN_EVENTS}) orphan USING (transaction_id)
WHERE log.event <> 'transaction' GROUP BY log.event"""

OFFERS_PER_ACCOUNT = """
SELECT n_offer, count(*) AS n_accounts
FROM (SELECT count(*) AS n_offer FROM campaign_log
      WHERE event = 'offer received' AND account_id IS NOT NULL GROUP BY account_id)
GROUP BY ALL"""

EXPIRY_EVENTS = f"""WITH {TYPED_INPUTS}
SELECT * FROM log
UNION ALL
SELECT log.* REPLACE ('offer end' AS event,
                      time_since_test_start + duration AS time_since_test_start)
FROM log LEFT JOIN offers USING (offer_id) WHERE log.event = 'offer received'"""

ACCOUNT_DAY_GRID = f"""
WITH dated AS (
    SELECT account_id, floor(time_since_test_start)::BIGINT AS day, event FROM ({EXPIRY_EVENTS})
    WHERE account_id IS NOT NULL AND time_since_test_start IS NOT NULL),
grid AS (SELECT DISTINCT id AS account_id, unnest(range(30)) AS day FROM account_profiles)
SELECT account_id, day, count(*) FILTER (event = 'offer received') AS offer_received,
       count(*) FILTER (event = 'offer end') AS offer_end
FROM dated FULL JOIN grid USING (account_id, day) GROUP BY ALL"""

ACTIVE_OFFERS_DAILY = f"""
SELECT *, sum(offer_received - offer_end) OVER (PARTITION BY account_id ORDER BY day)::BIGINT
              AS n_offers
FROM ({ACCOUNT_DAY_GRID})"""

PEAK_CONCURRENCY = f"""
SELECT max_n_offers, count(*) AS n_accounts
FROM (SELECT max(n_offers) AS max_n_offers FROM ({ACTIVE_OFFERS_DAILY}) GROUP BY account_id)
GROUP BY ALL"""

OVERLAP_DISTRIBUTION = f"""{WITH_LIFECYCLE}
SELECT n_overlapping_offers, count(*) AS n_receipts,
       ((20000 * count(*) // sum(count(*)) OVER () + 1) // 2) / 10000 AS pct
FROM lifecycle GROUP BY n_overlapping_offers"""

ISOLATED_OFFERS = f"""{WITH_LIFECYCLE}
SELECT transaction_id, account_id, offer_id, received_at, period_end, viewed_at
FROM periods ANTI JOIN pairs USING (transaction_id)"""

GAP_SURVIVAL = f"""{WITH_LIFECYCLE}
SELECT days_between, count(*) AS n_receipts,
       sum(count(*)) OVER (ORDER BY days_between DESC)::BIGINT AS n_at_least,
       n_at_least / (SELECT count(*) FROM matches) AS ecdf_mirror
FROM gaps WHERE n_overlapping_offers = 0 GROUP BY days_between"""

LIFECYCLE_FUNNEL = f"""{WITH_LIFECYCLE}
SELECT viewed_at IS NOT NULL AS viewed, completed_at IS NOT NULL AS completed,
       count(*) AS n_receipts, count(*) / sum(count(*)) OVER () AS pct, pct * 0.98 AS right_pct
FROM matches GROUP BY viewed, completed"""

CHANNEL_FUNNEL = f"""{WITH_LIFECYCLE},
names AS (SELECT unnest(['web', 'mobile', 'email', 'social']) AS channel)
SELECT channel, count(DISTINCT id) AS n_offers, count(received_at) AS n_received,
       count(viewed_at) AS n_viewed, count(completed_at) AS n_completed,
       n_viewed / nullif(n_received, 0) AS view_rate,
       n_completed / nullif(n_received, 0) AS completion_rate
FROM names LEFT JOIN offer_catalog ON list_contains(channels, channel)
LEFT JOIN matches ON offer_id = id GROUP BY channel"""

SEGMENT_FUNNEL = f"""{WITH_LIFECYCLE}
SELECT grouping(offer_type, gender, age_band)::INTEGER AS rolled_up, offer_type, gender, age_band,
       count(*) AS n_received, count(viewed_at) AS n_viewed, count(completed_at) AS n_completed,
       count(DISTINCT account_id) AS n_accounts
FROM (SELECT *, floor(age / 10)::BIGINT * 10 AS age_band
      FROM matches JOIN offers USING (offer_id) LEFT JOIN profiles USING (account_id))
GROUP BY CUBE (offer_type, gender, age_band) HAVING count(*) > 0"""

_REWARDED_CTE = """
rewarded AS (
    SELECT matches.*, offer_reward,
           completed_at IS NOT NULL AND (viewed_at IS NULL OR viewed_at > completed_at) AS unseen
    FROM matches LEFT JOIN log ON log.transaction_id = comp_transaction_id)"""

OFFER_PERFORMANCE = f"""{WITH_LIFECYCLE}, {_REWARDED_CTE}
SELECT offer_id, count(received_at) AS n_received, count(DISTINCT account_id) AS n_accounts,
       count(viewed_at) AS n_viewed, count(completed_at) AS n_completed,
       count(*) FILTER (unseen) AS n_completed_unseen,
       avg(viewed_at - received_at) AS mean_days_to_view,
       avg(completed_at - received_at) AS mean_days_to_complete,
       coalesce(sum(offer_reward), 0) AS reward_paid,
       coalesce(sum(offer_reward) FILTER (unseen), 0) AS reward_unseen
FROM offers LEFT JOIN rewarded USING (offer_id) GROUP BY offer_id"""

COMPLETION_AUDIT = f"""{WITH_LIFECYCLE}, {_REWARDED_CTE},
spent AS (
    SELECT m.transaction_id, {SPEND} AS amount FROM matches m JOIN purchases USING (account_id)
    WHERE time BETWEEN received_at AND completed_at GROUP BY ALL)
SELECT transaction_id, account_id, offer_id, coalesce(amount, 0) AS spend,
       spend >= min_value AS met_minimum, offer_reward,
       offer_reward = discount_value AS reward_matches
FROM rewarded JOIN offers USING (offer_id) LEFT JOIN spent USING (transaction_id)
WHERE completed_at IS NOT NULL"""

COMPLETION_SURVIVAL = f"""{WITH_LIFECYCLE},
exits AS (
    SELECT offer_id,
           floor(coalesce(completed_at, least(ended_at, 30)) - received_at)::BIGINT AS day,
           count(*) AS n, count(completed_at) AS n_completed
    FROM matches WHERE day >= 0 GROUP BY ALL),
risks AS (
    SELECT *, sum(n) OVER (PARTITION BY offer_id ORDER BY day DESC)::BIGINT AS n_at_risk FROM exits)
SELECT offer_id, day AS days_since_receipt, n_at_risk, n_completed, n - n_completed AS n_censored,
       product(1 - n_completed / n_at_risk) OVER (PARTITION BY offer_id ORDER BY day) AS survival
FROM risks"""

CAMPAIGN_REPORT_PACK = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS n_rows FROM ({report_sql})"
    for name, report_sql in {
        "sorted_catalog": SORTED_CATALOG,
        "registration_range": REGISTRATION_RANGE,
        "age_counts": AGE_COUNTS,
        "missing_patterns": MISSING_PATTERNS,
        "gender_counts": GENDER_COUNTS,
        "account_activity": ACCOUNT_ACTIVITY,
        "offer_key_coverage": OFFER_KEY_COVERAGE,
        "account_key_coverage": ACCOUNT_KEY_COVERAGE,
        "offers_per_account": OFFERS_PER_ACCOUNT,
        "peak_concurrency": PEAK_CONCURRENCY,
        "match_loss": MATCH_LOSS,
        "lifecycle_funnel": LIFECYCLE_FUNNEL,
        "overlap_distribution": OVERLAP_DISTRIBUTION,
        "gap_survival": GAP_SURVIVAL,
    }.items()
)
