"""DuckDB SQL reference queries for cohorts, labels and training tables. Spend uses a range join."""

from offerlens.queries.lifecycle_sql import LIFECYCLE_CTES
from offerlens.queries.preparation_sql import EXPORTED_INPUTS, TYPED_INPUTS


def _multiply_add(value: str, factor: int, addend: int = 0) -> str:
    return f"((({value})::UBIGINT * {factor}::UBIGINT + {addend}::UBIGINT) % {2**32}::UBIGINT)"


def _rotate_left(value: str, bits: int) -> str:
    return f"({_multiply_add(value, 2**bits)} | (({value}) >> {32 - bits}))"


def _xor_shift(value: str, bits: int) -> str:
    return f"xor({value}, ({value}) >> {bits})"


# Murmur3 x86_32 with seed 42. Each tail byte after the last 4-byte block is mixed as its own block.
_MIXED_BLOCK = _multiply_add(
    _rotate_left(_multiply_add("block", 0xCC9E2D51), 15), 0x1B873593
)
_MIXED_STATE = _multiply_add(_rotate_left("xor(state, mixed)", 13), 5, 0xE6546B64)
_FINAL_HASH = _xor_shift(
    _multiply_add(
        _xor_shift(_multiply_add(_xor_shift("h", 16), 0x85EBCA6B), 13), 0xC2B2AE35
    ),
    16,
)

_SPLITS = f"""
WITH ids AS (SELECT account_id FROM log WHERE account_id IS NOT NULL
             UNION SELECT account_id FROM profiles),
bytes AS (
    SELECT account_id, strlen(account_id) AS n,
           [('0x' || substr(hex(encode(account_id)), 2 * i + 1, 2))::BIGINT
            FOR i IN range(strlen(account_id))] AS b
    FROM ids),
blocks AS (
    SELECT account_id, n,
           [b[i + 1] + (b[i + 2] << 8) + (b[i + 3] << 16) + (b[i + 4] << 24)
            FOR i IN range(0, n - n % 4, 4)]
           || [IF(x < 128, x, x + {2**32 - 256}) FOR x IN b[n - n % 4 + 1:]] AS blocks
    FROM bytes),
states AS (
    SELECT account_id,
           xor(n::UBIGINT, list_reduce([42::UBIGINT] || [{_MIXED_BLOCK} FOR block IN blocks],
                                       lambda state, mixed: {_MIXED_STATE})) AS h
    FROM blocks),
hashes AS (SELECT account_id, {_FINAL_HASH}::BIGINT AS h FROM states)
SELECT account_id, (least(h, {2**32} - h) % 100)::INTEGER AS bucket,
       IF(bucket < 70, 'train', 'test') AS split
FROM hashes"""

SPEND = "round(sum(transaction_amount::DECIMAL(38, 9)), 2)::DOUBLE"

_COHORT_CTES = f"""
splits AS ({_SPLITS}),
treated AS (
    SELECT account_id, transaction_id, true AS is_offer, offer_ended_at FROM gaps
    WHERE viewed_at IS NOT NULL AND n_overlapping_offers = 0 AND days_between >= 4),
exposed AS (SELECT DISTINCT account_id FROM placed WHERE time < 5 AND contains(event, 'offer')),
controls AS (
    SELECT account_id, transaction_id, false AS is_offer, 0::DOUBLE AS offer_ended_at
    FROM placed ANTI JOIN exposed USING (account_id) WHERE time < 5),
cohort AS (FROM treated UNION ALL FROM controls),
spend AS (
    SELECT c.transaction_id, {SPEND} AS target, count(*) AS n_purchases
    FROM cohort c JOIN purchases USING (account_id)
    WHERE time BETWEEN offer_ended_at AND offer_ended_at + 4 GROUP BY ALL),
described AS (
    SELECT offer_id, account_id, transaction_id, is_offer, offer_ended_at, target,
           time_since_test_start, age, credit_card_limit, gender, account_age, discount_value,
           duration, min_value, offer_type, web_channel, mobile_channel, email_channel,
           social_channel, split, n_purchases
    FROM cohort JOIN log USING (account_id, transaction_id) JOIN splits USING (account_id)
    LEFT JOIN spend USING (transaction_id)
    LEFT JOIN profiles USING (account_id) LEFT JOIN offers USING (offer_id)),
unified AS (SELECT * EXCLUDE (n_purchases) FROM described WHERE n_purchases > 0),
with_zeros AS (
    SELECT * REPLACE (coalesce(target, 0) AS target, coalesce(n_purchases, 0) AS n_purchases)
    FROM described
    QUALIFY is_offer OR row_number() OVER (PARTITION BY account_id, is_offer
                                           ORDER BY time_since_test_start, transaction_id) = 1)"""

WITH_COHORTS = f"WITH {TYPED_INPUTS}, {LIFECYCLE_CTES}, {_COHORT_CTES}"

TREATED_COHORT = f"{WITH_COHORTS} SELECT * FROM treated"
EXPOSED_ACCOUNTS = f"{WITH_COHORTS} SELECT * FROM exposed"
CONTROL_COHORT = f"{WITH_COHORTS} SELECT * FROM controls"
COHORT_UNION = f"{WITH_COHORTS} SELECT * FROM cohort"
ACCOUNT_SPLIT = f"{WITH_COHORTS} SELECT * FROM splits"
FEATURE_TABLE = f"{WITH_COHORTS} SELECT * EXCLUDE (split) FROM unified"
TRAINING_TABLE = f"{WITH_COHORTS} SELECT * FROM unified"
TRAINING_TABLE_WITH_ZEROS = f"{WITH_COHORTS} SELECT * FROM with_zeros"

WINDOW_SPEND = f"""{WITH_COHORTS}
SELECT cohort.*, target FROM cohort JOIN spend USING (transaction_id)"""

PROCESS_JSON_EXPORTS = f"""
WITH {EXPORTED_INPUTS}, {LIFECYCLE_CTES}, {_COHORT_CTES} SELECT * FROM unified"""

RESUME_FROM_LIFECYCLE = f"""{WITH_COHORTS}
SELECT split, is_offer, count(*) AS n_rows, count(DISTINCT account_id) AS n_accounts,
       sum(target) AS total_target
FROM unified GROUP BY ALL"""

COHORT_ATTRITION = f"""{WITH_COHORTS},
stages(stage_no, stage) AS (
    VALUES (1, 'received'), (2, 'in_lifecycle'), (3, 'viewed'), (4, 'isolated'),
           (5, 'quiet_gap'), (6, 'with_purchase')),
kept AS (
    SELECT 1 AS stage_no, account_id FROM log WHERE event = 'offer received'
    UNION ALL SELECT 2, account_id FROM lifecycle
    UNION ALL SELECT 3, account_id FROM lifecycle WHERE viewed_at IS NOT NULL
    UNION ALL SELECT 4, account_id FROM lifecycle
              WHERE viewed_at IS NOT NULL AND n_overlapping_offers = 0
    UNION ALL SELECT 5, account_id FROM treated
    UNION ALL SELECT 6, account_id FROM treated SEMI JOIN spend USING (transaction_id))
SELECT stage_no, stage, count(kept.stage_no) AS n_receipts, count(DISTINCT account_id) AS n_accounts
FROM stages LEFT JOIN kept USING (stage_no) GROUP BY ALL"""

COHORT_BALANCE = f"""{WITH_COHORTS},
features AS (
    SELECT is_offer, unnest(['age', 'credit_card_limit', 'account_age']) AS feature,
           unnest([age, credit_card_limit, account_age]) AS x
    FROM unified)
SELECT feature, count(x) FILTER (is_offer) AS n_treated,
       count(x) FILTER (NOT is_offer) AS n_control,
       avg(x) FILTER (is_offer) AS mean_treated, avg(x) FILTER (NOT is_offer) AS mean_control,
       (mean_treated - mean_control) / nullif(sqrt(
           (var_samp(x) FILTER (is_offer) + var_samp(x) FILTER (NOT is_offer)) / 2), 0)
           AS standardized_difference
FROM (SELECT unnest(['age', 'credit_card_limit', 'account_age']) AS feature)
LEFT JOIN features USING (feature) GROUP BY feature"""

OUTCOME_WINDOW_SENSITIVITY = f"""{WITH_COHORTS},
lengths AS (SELECT w::INTEGER AS w FROM range(1, 8) t(w)),
early AS (FROM placed JOIN lengths ON time < w + 1),
members AS (
    SELECT w, true AS is_offer, account_id, transaction_id AS id, offer_ended_at
    FROM gaps JOIN lengths ON days_between >= w
    WHERE viewed_at IS NOT NULL AND n_overlapping_offers = 0
    UNION ALL
    SELECT w, false, account_id, transaction_id, 0 FROM early
    ANTI JOIN (FROM early WHERE contains(event, 'offer')) USING (w, account_id)),
targets AS (
    SELECT w, is_offer, id, {SPEND} AS target FROM members JOIN purchases USING (account_id)
    WHERE time BETWEEN offer_ended_at AND offer_ended_at + w GROUP BY ALL)
SELECT w AS window_days, is_offer, count(members.id) AS n_cohort,
       count(targets.id) AS n_with_purchase, avg(target) AS mean_target
FROM (SELECT w, unnest([false, true]) AS is_offer FROM lengths)
LEFT JOIN members USING (w, is_offer) LEFT JOIN targets USING (w, is_offer, id)
GROUP BY ALL"""

OFFER_SPEND_LIFT = f"""{WITH_COHORTS},
control AS (SELECT count(*) AS n, avg(target) AS mean, var_samp(target) / count(*) AS noise
            FROM with_zeros WHERE NOT is_offer)
SELECT offer_id, count(*) AS n_treated, avg(target) AS mean_treated,
       (SELECT n FROM control) AS n_control, (SELECT mean FROM control) AS mean_control,
       avg(target) - (SELECT mean FROM control) AS lift,
       sqrt(var_samp(target) / count(*) + (SELECT noise FROM control)) AS std_error
FROM with_zeros WHERE is_offer GROUP BY offer_id"""
