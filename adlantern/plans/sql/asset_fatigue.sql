-- An asset's click rate in its first and its last two weeks.
WITH days AS (
    SELECT *, min(date) OVER asset AS first_date, max(date) OVER asset AS last_date,
        date <= first_date + 13 AS early, date >= last_date - 13 AS late
    FROM current_asset_days
    WHERE impressions > 0 AND clicks IS NOT NULL
    WINDOW asset AS (PARTITION BY account_id, campaign_id, asset_id)
)
SELECT account_id, campaign_id, asset_id, first_date, last_date,
    CAST(sum(impressions) FILTER (early) AS BIGINT) AS early_impressions,
    CAST(sum(impressions) FILTER (late) AS BIGINT) AS late_impressions,
    sum(clicks) FILTER (early) / early_impressions AS early_ctr,
    sum(clicks) FILTER (late) / late_impressions AS late_ctr,
    late_ctr / nullif(early_ctr, 0) AS retention,
    (early_impressions >= 1000 AND late_impressions >= 1000 AND round(retention, 9) < 0.7) IS TRUE AS fatigued
FROM days
WHERE last_date - first_date >= 27
GROUP BY 1, 2, 3, 4, 5
