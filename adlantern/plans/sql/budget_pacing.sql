-- Monthly use of each campaign's budget.
SELECT account_id, campaign_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS days,
    sum(budget_amount) / 1e6 AS budget, sum(cost) / 1e6 AS cost, sum(cost) / sum(budget_amount) AS utilisation,
    median(cost / budget_amount) AS median_day_utilisation,
    count(*) FILTER (cost > budget_amount) AS over_days, count(*) FILTER (cost = 0) AS idle_days
FROM current_campaign_days
WHERE budget_amount > 0 AND cost IS NOT NULL
GROUP BY 1, 2, 3
