-- The features by which accounts are segmented.
SELECT account_id, ln(sum(cost) / 1e6 / rate) AS log_cost,
    ln(1 + greatest(sum(conversions), 0)) AS log_conversions,
    ln(count(DISTINCT campaign_id)) AS log_campaigns, count(*) FILTER (limited) / count(*) AS limited_share
FROM scoped_campaign_days JOIN account_rates USING (account_id)
GROUP BY account_id, rate
HAVING sum(cost) / rate > 0
