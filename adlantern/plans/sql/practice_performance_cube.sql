-- Spend and conversions for every subset of four settings.
SELECT
    CAST(grouping(bidding_strategy, selected_channels, has_lookalike_audience, is_limited_by_budget) AS INTEGER)
        AS rolled_up,
    bidding_strategy, selected_channels, has_lookalike_audience, is_limited_by_budget,
    count(DISTINCT campaign_id) AS campaigns, count(*) AS campaign_days, sum(cost) AS cost_usd,
    sum(conversions) AS conversions, sum(cost) / nullif(sum(conversions), 0) AS cpa_usd
FROM campaign_data
WHERE cost IS NOT NULL
GROUP BY CUBE (bidding_strategy, selected_channels, has_lookalike_audience, is_limited_by_budget)
HAVING count(*) > 0
