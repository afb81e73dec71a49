-- The campaign-days that the spend forecast covers, with their baseline and actual cost.
WITH baselines AS (
    SELECT account_id, campaign_id, avg(cost / 1e6) AS baseline_cost
    FROM current_campaign_days WHERE date BETWEEN '2024-05-27' AND '2024-06-23'
    GROUP BY ALL HAVING count(cost) >= 14
)
SELECT account_id, campaign_id, date, baseline_cost, cost / 1e6 AS actual_cost
FROM (SELECT *, DATE '2024-06-24' + CAST(unnest(range(7)) AS INTEGER) AS date FROM baselines)
LEFT JOIN current_campaign_days USING (account_id, campaign_id, date)
