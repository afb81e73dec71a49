-- One least-squares line per campaign, from covariances.
WITH points AS (
    SELECT account_id, campaign_id, cost, conversions, ln(cost / 1e6) AS x, ln(1 + conversions) AS y
    FROM current_campaign_days WHERE date <= '2024-06-30' AND cost > 0 AND conversions >= 0
)
SELECT account_id, campaign_id, count(*) AS days,
    avg(y) - avg(x) * covar_pop(x, y) / var_pop(x) AS intercept, covar_pop(x, y) / var_pop(x) AS elasticity,
    pow(corr(x, y), 2) AS r_squared, avg(cost / 1e6) AS mean_cost,
    exp(intercept + elasticity * ln(mean_cost)) - 1 AS conversions_now,
    exp(intercept + elasticity * ln(1.2 * mean_cost)) - 1 AS conversions_raised
FROM points
GROUP BY 1, 2
HAVING count(*) >= 14 AND count(DISTINCT cost) > 1 AND count(DISTINCT conversions) > 1
