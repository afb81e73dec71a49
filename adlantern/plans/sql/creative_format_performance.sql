-- Weekly results per creative format.
SELECT CAST(date_trunc('week', date) AS DATE) AS week,
    CASE
        WHEN field_type NOT IN ('YOUTUBE_VIDEO', 'VIDEO') THEN field_type
        WHEN aspect_ratio > 1 THEN 'HORIZONTAL VIDEO'
        WHEN aspect_ratio = 1 THEN 'SQUARE VIDEO'
        WHEN aspect_ratio > 0 THEN 'VERTICAL VIDEO'
        ELSE 'UNKNOWN VIDEO'
    END AS asset_format,
    count(DISTINCT account_id) AS accounts, count(DISTINCT asset_id) AS assets,
    CAST(coalesce(sum(impressions), 0) AS BIGINT) AS impressions, CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks,
    coalesce(sum(conversions), 0) AS conversions, sum(cost / 1e6 / rate) AS cost_usd,
    coalesce(sum(clicks), 0) / nullif(sum(impressions), 0) AS ctr, cost_usd / nullif(sum(conversions), 0) AS cpa_usd
FROM scoped_asset_days JOIN account_rates USING (account_id) LEFT JOIN asset_shapes USING (asset_id)
GROUP BY 1, 2
