"""DuckDB SQL for the lifecycle queries. Overlaps are found by comparing intervals pairwise."""

from offerlens.queries.preparation_sql import CLEAN_EVENTS, CLEAN_OFFERS, TYPED_INPUTS


def _match_responses_sql(event: str) -> str:
    """Build SQL matching each receipt to the first later response not consumed by a newer one."""
    return f"""
WITH steps AS (
    SELECT *, row_number() OVER thread AS place,
           sum(CASE WHEN kind = 0 THEN 1 ELSE -1 END) OVER thread AS surplus
    FROM timeline WHERE event IN ('offer received', '{event}')
    WINDOW thread AS (PARTITION BY account_id, offer_id ORDER BY time, kind, transaction_id))
SELECT account_id, r.transaction_id, arg_min(e.transaction_id, e.place) AS id, min(e.time) AS time
FROM steps r JOIN steps e USING (account_id, offer_id)
WHERE r.kind = 0 AND e.place > r.place AND e.surplus = r.surplus - 1
  AND e.time <= r.time + r.duration
GROUP BY ALL"""


LIFECYCLE_CTES = f"""
placed AS (SELECT *, time_since_test_start AS time FROM log
           WHERE account_id IS NOT NULL AND time_since_test_start IS NOT NULL),
purchases AS (FROM placed WHERE event = 'transaction'),
timeline AS (
    SELECT account_id, offer_id, transaction_id, time, event, duration,
           list_position(['offer received', 'offer viewed', 'offer completed'], event) - 1 AS kind
    FROM placed JOIN offers USING (offer_id) WHERE kind >= 0),
views AS ({_match_responses_sql("offer viewed")}),
completions AS ({_match_responses_sql("offer completed")}),
matches AS (
    SELECT account_id, transaction_id, offer_id, r.time AS received_at,
           r.time + duration AS ended_at, v.id AS view_transaction_id, v.time AS viewed_at,
           c.id AS comp_transaction_id, c.time AS completed_at
    FROM timeline r
    LEFT JOIN views v USING (account_id, transaction_id)
    LEFT JOIN completions c USING (account_id, transaction_id)
    WHERE kind = 0),
periods AS (SELECT *, coalesce(completed_at, ended_at) AS period_end FROM matches),
pairs AS (
    SELECT account_id, a.transaction_id, b.transaction_id AS other_id, a.offer_id,
           b.offer_id AS other_offer
    FROM periods a JOIN periods b USING (account_id)
    WHERE a.transaction_id <> b.transaction_id
      AND a.received_at < b.period_end AND b.received_at < a.period_end),
lifecycle AS (
    SELECT matches.*, coalesce(n, 0) AS n_overlapping_offers
    FROM matches
    LEFT JOIN (SELECT account_id, transaction_id, count(*) AS n FROM pairs GROUP BY ALL)
         USING (account_id, transaction_id)),
gaps AS (
    SELECT *, coalesce(next_viewed_at, 29) - offer_ended_at AS days_between
    FROM (SELECT *, least(ended_at, completed_at, 29) AS offer_ended_at,
                 lead(viewed_at) OVER (PARTITION BY account_id
                                       ORDER BY received_at, transaction_id) AS next_viewed_at
          FROM lifecycle))"""

WITH_LIFECYCLE = f"WITH {TYPED_INPUTS}, {LIFECYCLE_CTES}"

RECEIPTS = f"""{WITH_LIFECYCLE}
SELECT transaction_id, account_id, offer_id, time AS received_at
FROM placed WHERE event = 'offer received'"""

OFFER_EXPIRY = f"""{WITH_LIFECYCLE}
SELECT account_id, transaction_id, offer_id, received_at, ended_at FROM matches"""

TAGGED_TIMELINE = f"""{WITH_LIFECYCLE}
SELECT account_id, offer_id, transaction_id, time, kind, duration FROM timeline"""

ORDERED_TIMELINE = f"""
SELECT *, row_number() OVER (PARTITION BY account_id, offer_id
                             ORDER BY time, kind, transaction_id) AS position
FROM ({TAGGED_TIMELINE})"""

MATCH_VIEWS = f"{WITH_LIFECYCLE} SELECT * EXCLUDE (comp_transaction_id, completed_at) FROM matches"
MATCH_COMPLETIONS = f"{WITH_LIFECYCLE} SELECT * FROM matches"
OFFER_LIFECYCLE = f"{WITH_LIFECYCLE} SELECT * FROM lifecycle"

EFFECTIVE_END = f"""{WITH_LIFECYCLE}
SELECT transaction_id, period_end, least(ended_at, completed_at, 29) AS offer_ended_at
FROM periods"""

OVERLAP_COUNT = f"""{WITH_LIFECYCLE}
SELECT account_id, transaction_id, n_overlapping_offers FROM lifecycle"""

NEXT_VIEW_GAP = f"""{WITH_LIFECYCLE}
SELECT transaction_id, account_id, received_at, next_viewed_at, offer_ended_at, days_between
FROM gaps"""

OFFER_PAIR_OVERLAP = f"""{WITH_LIFECYCLE}
SELECT least(offer_id, other_offer) AS offer_a, greatest(offer_id, other_offer) AS offer_b,
       count(*) AS n_pairs, count(DISTINCT account_id) AS n_accounts
FROM pairs WHERE transaction_id < other_id GROUP BY ALL"""

PURCHASE_ATTRIBUTION = f"""{WITH_LIFECYCLE},
credits AS (
    SELECT p.transaction_id, count(*) AS n,
           max(struct_pack(viewed_at, id := c.transaction_id, offer := c.offer_id)) AS best
    FROM purchases p JOIN periods c USING (account_id)
    WHERE time BETWEEN viewed_at AND period_end GROUP BY ALL)
SELECT transaction_id, account_id, time_since_test_start, transaction_amount,
       coalesce(n, 0) AS n_candidates, best.id AS receipt_transaction_id, best.offer AS offer_id
FROM log LEFT JOIN credits USING (transaction_id) WHERE event = 'transaction'"""

# Fully recompute the snapshot after each load by using (account, load) as the account key.
LIFECYCLE_UPSERT = f"""
WITH offers AS ({CLEAN_OFFERS}),
arrivals AS (SELECT record_id AS transaction_id, floor(load_day / 7)::INTEGER AS arrival
             FROM campaign_log),
log AS (
    SELECT e.* REPLACE (struct_pack(id := account_id, state) AS account_id)
    FROM ({CLEAN_EVENTS}) e JOIN arrivals USING (transaction_id)
    JOIN (SELECT DISTINCT arrival AS state FROM arrivals) ON arrival <= state
    WHERE e.account_id IS NOT NULL),
{LIFECYCLE_CTES},
states AS (
    SELECT *, lag(outcome) OVER (PARTITION BY transaction_id ORDER BY state) AS earlier
    FROM (SELECT * REPLACE (account_id.id AS account_id), lifecycle.account_id.state AS state,
                 [view_transaction_id, comp_transaction_id, n_overlapping_offers] AS outcome
          FROM lifecycle))
SELECT * EXCLUDE (state, outcome, earlier), min(state) OVER receipt AS first_load,
       max(state) FILTER (outcome IS DISTINCT FROM earlier) OVER receipt AS last_changed_load
FROM states
WINDOW receipt AS (PARTITION BY transaction_id)
QUALIFY state = max(state) OVER receipt"""

RECEIPT_HISTORY_FEATURES = f"""{WITH_LIFECYCLE}
SELECT transaction_id, account_id, offer_id, received_at, bought.*, answered.*
FROM matches r,
LATERAL (SELECT count(*) AS n_purchases,
                coalesce(round(sum(transaction_amount::DECIMAL(38, 9)), 2), 0)::DOUBLE
                    AS total_spend,
                r.received_at - max(time) AS days_since_purchase
         FROM purchases p WHERE p.account_id = r.account_id AND time < r.received_at) bought,
LATERAL (SELECT count(*) AS n_received,
                count(*) FILTER (m.viewed_at < r.received_at) AS n_viewed,
                count(*) FILTER (m.completed_at < r.received_at) AS n_completed
         FROM matches m
         WHERE m.account_id = r.account_id AND m.received_at < r.received_at) answered"""
