-- Runs of consecutive days limited by budget.
WITH marked AS (
    SELECT *, max(date) OVER (PARTITION BY account_id, campaign_id) AS last_date,
        date - CAST(row_number() OVER (PARTITION BY account_id, campaign_id, limited ORDER BY date) AS INTEGER) AS run
    FROM current_campaign_days
)
SELECT account_id, campaign_id, min(date) AS start_date, max(date) AS end_date, count(*) AS days,
    sum(cost) / 1e6 AS cost, max(date) = last_date AS ongoing
FROM marked
WHERE limited
GROUP BY account_id, campaign_id, run, last_date
