"""DuckDB SQL for first-wave lift. Queries that fit models have no SQL equivalent."""

from offerlens.queries.preparation_sql import TYPED_INPUTS

FIRST_WAVE = f"""WITH {TYPED_INPUTS},
timed AS (SELECT *, time_since_test_start AS time FROM log),
received AS (FROM timed WHERE event = 'offer received'),
sent AS (SELECT DISTINCT account_id, offer_id, true AS exposed FROM received WHERE time = 0),
spent AS (SELECT account_id, round(sum(transaction_amount::DECIMAL(38, 9)), 2)::DOUBLE AS spend
          FROM timed WHERE event = 'transaction' AND time BETWEEN 0 AND 4 GROUP BY account_id)
SELECT account_id, coalesce(sent.exposed, false) AS exposed, offer_id AS offer,
       coalesce(spent.spend, 0) AS spend
FROM profiles SEMI JOIN received USING (account_id)
LEFT JOIN sent USING (account_id) LEFT JOIN spent USING (account_id)
QUALIFY count(*) OVER (PARTITION BY account_id) = 1 AND (sent.exposed IS NULL OR offer IS NOT NULL)
"""

FIRST_WAVE_LIFT = f"""
WITH wave AS ({FIRST_WAVE}),
control AS (SELECT count(*) AS n, avg(spend) AS mean, var_samp(spend) / count(*) AS noise
            FROM wave WHERE NOT exposed)
SELECT offer AS offer_id, count(*) AS n_treated, avg(spend) AS mean_treated,
       (SELECT n FROM control) AS n_control, (SELECT mean FROM control) AS mean_control,
       avg(spend) - (SELECT mean FROM control) AS lift,
       sqrt(var_samp(spend) / count(*) + (SELECT noise FROM control)) AS std_error
FROM wave WHERE exposed GROUP BY offer"""
