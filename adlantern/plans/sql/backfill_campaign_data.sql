-- The bid and budget report from 2024-03-01 on, by account and month.
WITH with_lookalike AS (
    SELECT campaign_id
    FROM current_audience_days
    SEMI JOIN discover_accounts USING (account_id)
    SEMI JOIN scoped_lookalikes USING (criterion_id)
    WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
        AND date BETWEEN '2024-03-01' AND '2024-06-30'
)
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
    count(DISTINCT campaign_id) AS campaigns, count(*) AS campaign_days,
    sum(cost / 1e6 / rate) AS cost, sum(conversions) AS conversions, CAST(sum(edits) AS BIGINT) AS changes,
    count(*) FILTER (campaign_id IN (FROM with_lookalike)) AS lookalike_days,
    count(*) FILTER (limited) AS limited_days
FROM current_campaign_days
SEMI JOIN discover_accounts USING (account_id)
LEFT JOIN account_rates USING (account_id)
LEFT JOIN daily_change_counts USING (account_id, campaign_id, date)
WHERE channel_type = 'DEMAND_GEN' AND date BETWEEN '2024-03-01' AND '2024-06-30'
GROUP BY 1, 2
