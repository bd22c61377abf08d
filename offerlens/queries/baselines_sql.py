"""DuckDB SQL reference queries for model inputs and baselines."""

from offerlens.queries.cohorts_sql import WITH_COHORTS

_NUMERIC_FEATURES = [
    "time_since_test_start",
    "discount_value",
    "duration",
    "min_value",
    "web_channel",
    "mobile_channel",
    "email_channel",
    "social_channel",
    "age",
    "credit_card_limit",
    "account_age",
]


def _mean_rank(order_col: str, partition_col: str, direction: str = "ASC") -> str:
    return (
        f"(rank() OVER (PARTITION BY {partition_col} ORDER BY {order_col} {direction} NULLS LAST)"
        f" + (count(*) OVER (PARTITION BY {partition_col}, {order_col}) - 1) / 2)"
    )


_SPEARMAN = """
IF(min(rank_x) < max(rank_x) AND min(rank_y) < max(rank_y), corr(rank_x, rank_y), NULL)"""

SPLIT_FRAMES = f"""{WITH_COHORTS}
SELECT transaction_id, time_since_test_start, discount_value, duration, min_value, offer_type,
       web_channel, mobile_channel, email_channel, social_channel, age, credit_card_limit,
       account_age, target, split
FROM unified"""

ENCODE_FEATURES = f"""{WITH_COHORTS}
SELECT transaction_id, split, target, level AS offer_type,
       (dense_rank() OVER (ORDER BY level) - 1)::INTEGER AS offer_type_code,
       {", ".join(f"{name}::DOUBLE AS {name}" for name in _NUMERIC_FEATURES)}
FROM (SELECT *, coalesce(offer_type, 'None') AS level FROM unified)"""

FEATURE_RANK_CORRELATION = f"""{WITH_COHORTS},
stacked AS (
    SELECT unnest({_NUMERIC_FEATURES}) AS feature, unnest([{", ".join(_NUMERIC_FEATURES)}]) AS x, target
    FROM unified WHERE split = 'train'),
ranked AS (
    SELECT feature, {_mean_rank("x", "feature")} AS rank_x,
           {_mean_rank("target", "feature")} AS rank_y
    FROM stacked WHERE x IS NOT NULL AND target IS NOT NULL)
SELECT feature, count(rank_x) AS n_rows, {_SPEARMAN} AS spearman_correlation
FROM (SELECT unnest({_NUMERIC_FEATURES}) AS feature) LEFT JOIN ranked USING (feature) GROUP BY feature"""

_MEAN_TARGET = "sum(round(target * 100)) / (100 * count(*))"

OFFER_MEAN_METRICS = f"""{WITH_COHORTS},
labelled AS (FROM unified WHERE target IS NOT NULL),
train AS (FROM labelled WHERE split = 'train'),
means AS (SELECT offer_id AS offer, {_MEAN_TARGET} AS mean FROM train GROUP BY offer_id),
scored AS (
    SELECT split, target, coalesce(mean, (SELECT {_MEAN_TARGET} FROM train)) AS prediction
    FROM labelled LEFT JOIN means ON offer IS NOT DISTINCT FROM offer_id),
ranked AS (
    SELECT *, {_mean_rank("target", "split")} AS rank_x,
           {_mean_rank("prediction", "split")} AS rank_y
    FROM scored WHERE prediction IS NOT NULL),
metrics AS (
    SELECT split, avg((target - prediction) ** 2) AS mse,
           [sqrt(mse), 1 - mse / nullif(var_pop(target), 0), {_SPEARMAN}] AS results
    FROM ranked GROUP BY split)
SELECT unnest(['rmse', 'r2', 'spearman_correlation']) AS metric,
       unnest((SELECT results FROM metrics WHERE split = 'train')) AS train,
       unnest((SELECT results FROM metrics WHERE split = 'test')) AS test"""

RULE_GAINS_CURVES = f"""{WITH_COHORTS},
scored AS (
    SELECT unnest(['credit_card_limit', 'account_age', 'discount_value']) AS policy,
           unnest([credit_card_limit, account_age, discount_value]) AS score, transaction_id, target
    FROM unified WHERE is_offer)
SELECT policy, transaction_id, score,
       IF(score IS NULL, NULL, {_mean_rank("score", "policy", "DESC")})
           / count(score) OVER (PARTITION BY policy) AS pct_pop,
       sum(coalesce(target, 0)::DECIMAL(38, 9))
           OVER (PARTITION BY policy ORDER BY score DESC NULLS LAST, transaction_id)::DOUBLE
           AS target_cumsum
FROM scored"""

POPULATION_RANK = f"""
SELECT transaction_id,
       max(pct_pop) FILTER (policy = 'credit_card_limit') AS pct_pop_credit_card_limit,
       max(pct_pop) FILTER (policy = 'account_age') AS pct_pop_account_age,
       max(pct_pop) FILTER (policy = 'discount_value') AS pct_pop_discount_value
FROM ({RULE_GAINS_CURVES}) GROUP BY transaction_id"""
