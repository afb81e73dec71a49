-- All campaigns in order of USD spend.
WITH spend AS (
    SELECT account_id, campaign_id, sum(cost) / 1e6 / rate AS cost_usd
    FROM scoped_campaign_days JOIN account_rates USING (account_id) GROUP BY account_id, campaign_id, rate
)
SELECT *, row_number() OVER ranking AS place,
    cost_usd / sum(cost_usd) OVER (PARTITION BY account_id) AS account_share,
    sum(cost_usd) OVER ranking / sum(cost_usd) OVER () AS cumulative_share,
    round((sum(cost_usd) OVER ranking - cost_usd) / sum(cost_usd) OVER (), 9) < 0.8 AS core
FROM spend
WHERE cost_usd > 0
WINDOW ranking AS (ORDER BY cost_usd DESC, campaign_id, account_id)
