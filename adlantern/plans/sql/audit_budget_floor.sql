-- Each campaign's latest budget against the floor of 100 USD.
SELECT account_id, campaign_id, date, budget_usd, round(budget_usd, 6) >= 100 AS passed,
    count(*) FILTER (round(budget_usd, 6) < 100) OVER campaign AS days_below
FROM (
    SELECT *, budget_amount / 1e6 / rate AS budget_usd
    FROM scoped_campaign_days LEFT JOIN account_rates USING (account_id)
)
WINDOW campaign AS (PARTITION BY account_id, campaign_id)
QUALIFY date = max(date) OVER campaign
