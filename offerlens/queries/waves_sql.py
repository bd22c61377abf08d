"""DuckDB SQL equivalents of the randomized wave queries, using one row per observed day."""

from offerlens.queries.cohorts_sql import SPEND, WITH_COHORTS

_WITH_WAVES = f"""{WITH_COHORTS},
plans AS (SELECT DISTINCT account_id, wave, send_day, offer_id FROM wave_assignments
          WHERE account_id IS NOT NULL),
arms AS (FROM plans QUALIFY count(*) OVER (PARTITION BY account_id, wave) = 1),
outcomes AS (
    SELECT a.*, offer_id IS NOT NULL AS is_offer,
           coalesce((SELECT {SPEND} FROM purchases p WHERE p.account_id = a.account_id
                     AND time BETWEEN send_day AND send_day + 4), 0) AS spend,
           coalesce((SELECT {SPEND} FROM purchases p WHERE p.account_id = a.account_id
                     AND time < send_day), 0) AS prior_spend,
           split
    FROM arms a JOIN splits USING (account_id))"""

WAVE_OUTCOMES = f"{_WITH_WAVES} FROM outcomes"

WAVE_DELIVERY_AUDIT = f"""{_WITH_WAVES},
sent AS (FROM placed WHERE event = 'offer received'),
served AS (
    SELECT *, EXISTS (FROM sent s WHERE s.account_id = o.account_id AND time = send_day) AS reached,
           EXISTS (FROM sent s WHERE s.account_id = o.account_id AND time = send_day
                   AND s.offer_id = o.offer_id) AS delivered
    FROM outcomes o),
filed AS (
    SELECT wave, count(*) AS n_filed, count(*) - count(arms.send_day) AS n_set_aside
    FROM wave_assignments LEFT JOIN arms USING (account_id, wave) GROUP BY wave)
SELECT wave, n_filed, n_set_aside, count(*) FILTER (is_offer) AS n_treated,
       count(*) FILTER (NOT is_offer) AS n_holdout, count(*) FILTER (delivered) AS n_delivered,
       count(*) FILTER (is_offer AND reached AND NOT delivered) AS n_misdelivered,
       count(*) FILTER (NOT is_offer AND reached) AS n_contaminated,
       (avg(prior_spend) FILTER (is_offer) - avg(prior_spend) FILTER (NOT is_offer))
       / nullif(sqrt((var_samp(prior_spend) FILTER (is_offer)
                      + var_samp(prior_spend) FILTER (NOT is_offer)) / 2), 0)
           AS prior_spend_imbalance
FROM filed LEFT JOIN served USING (wave) GROUP BY ALL"""

OFFER_PAYBACK_CURVES = f"""{_WITH_WAVES},
days AS (SELECT *, unnest(range(30))::INTEGER AS day FROM arms),
observations AS (
    SELECT d.account_id, wave, d.offer_id, day,
           coalesce(sum(transaction_amount) FILTER (event = 'transaction'), 0) AS paid,
           coalesce(sum(offer_reward) FILTER (event = 'offer completed'), 0) AS earned
    FROM days d LEFT JOIN placed e ON e.account_id = d.account_id AND floor(time) = send_day + day
    WHERE send_day + day <= 29 GROUP BY ALL),
holdouts AS (SELECT wave, day, avg(paid) AS paid, avg(earned) AS earned FROM observations
             WHERE offer_id IS NULL GROUP BY ALL),
curves AS (
    SELECT offer_id, day, count(*) AS n_treated, avg(o.paid - h.paid) AS extra_spend,
           avg(o.earned - h.earned) AS extra_reward
    FROM observations o JOIN holdouts h USING (wave, day) WHERE offer_id IS NOT NULL GROUP BY ALL)
SELECT *, sum(extra_spend - extra_reward) OVER (PARTITION BY offer_id ORDER BY day)
              AS cumulative_net
FROM curves"""
