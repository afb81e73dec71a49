-- The last 28 days against the 28 before.
WITH periods AS (
    SELECT account_id,
        coalesce(sum(cost) FILTER (recent), 0) AS spent, coalesce(sum(cost) FILTER (NOT recent), 0) AS spent_before,
        coalesce(sum(conversions) FILTER (recent), 0) AS won,
        coalesce(sum(conversions) FILTER (NOT recent), 0) AS won_before,
        count(DISTINCT campaign_id) - count(DISTINCT campaign_id) FILTER (NOT recent) AS started_campaigns,
        count(DISTINCT campaign_id) - count(DISTINCT campaign_id) FILTER (recent) AS stopped_campaigns
    FROM (SELECT *, date >= '2024-06-03' AS recent FROM scoped_campaign_days WHERE date >= '2024-05-06')
    GROUP BY ALL
)
SELECT account_id, spent / 1e6 / rate AS cost_usd, spent_before / 1e6 / rate AS prior_cost_usd,
    won AS conversions, won_before AS prior_conversions, spent / nullif(spent_before, 0) AS cost_ratio,
    won / nullif(won_before, 0) AS conversions_ratio, started_campaigns, stopped_campaigns
FROM periods LEFT JOIN account_rates USING (account_id)
