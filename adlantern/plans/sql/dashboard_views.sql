-- What each of the dashboard's names shows per account, after one daily run and one pair of insights.
WITH shown AS (
    SELECT 'campaign_data' AS view_name, account_id, date, cost FROM campaign_data
    UNION ALL BY NAME
    SELECT 'campaigns_assets_count' AS view_name, account_id, landscape_video_count AS wide
    FROM enrich_video_counts
    UNION ALL BY NAME
    SELECT 'account_conversion_action' AS view_name, account_id FROM account_conversion_action
    UNION ALL BY NAME
    SELECT 'audience_performance' AS view_name, account_id, date, cost FROM audience_performance
    UNION ALL BY NAME
    SELECT 'assets_performance' AS view_name, account_id, date, cost,
        if(asset_type_inferred = 'HORIZONTAL VIDEO', 1, 0) AS wide
    FROM enrich_asset_labels
    UNION ALL BY NAME
    SELECT 'insights' AS view_name, DATE '2024-07-01' AS date FROM range(2)
)
SELECT view_name, account_id, count(*) AS row_count, max(date) AS last_date, sum(cost) AS cost,
    CAST(sum(wide) AS BIGINT) AS landscape_videos
FROM shown
GROUP BY ALL
