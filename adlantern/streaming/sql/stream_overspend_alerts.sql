-- The first version of each campaign-day that shows over twice the budget spent.
SELECT campaign_id, date, account_id, fetched_at AS alerted_at, budget_amount, cost,
    cost / budget_amount AS overspend_ratio
FROM campaign_days
WHERE budget_amount > 0 AND cost > 2 * budget_amount
QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY fetched_at) = 1
