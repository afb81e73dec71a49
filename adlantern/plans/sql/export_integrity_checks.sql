-- The seven integrity checks, row by row.
WITH outcomes(check_name, account_id, failed) AS (
    SELECT 'no_link', account_id, account_id NOT IN (SELECT account_id FROM ad_accounts WHERE ocid IS NOT NULL)
    FROM scoped_campaign_days
    UNION ALL
    SELECT 'no_rate', account_id, account_id NOT IN (SELECT account_id FROM account_rates)
    FROM scoped_campaign_days
    UNION ALL
    SELECT 'renamed', account_id,
        count(DISTINCT [account_name, campaign_name]) OVER (PARTITION BY account_id, campaign_id) > 1
    FROM scoped_campaign_days
    UNION ALL
    SELECT 'ad_without_campaign', account_id,
        (account_id, campaign_id) NOT IN (SELECT (account_id, campaign_id) FROM scoped_campaign_days)
    FROM scoped_ads
    UNION ALL
    SELECT 'audience_without_ad', account_id, ag_id NOT IN (SELECT ag_id FROM scoped_ads)
    FROM extract_audience_metrics
    UNION ALL
    SELECT 'asset_listed_twice', account_id,
        asset_id IN (SELECT asset_id FROM extract_video_assets GROUP BY ALL HAVING count(*) > 1)
    FROM scoped_asset_days
    UNION ALL
    SELECT 'video_without_asset', account_id,
        field_type = 'YOUTUBE_VIDEO' AND asset_id NOT IN (SELECT asset_id FROM extract_video_assets)
    FROM scoped_asset_days
)
SELECT check_name, count(account_id) AS checked_rows, count(*) FILTER (failed) AS failed_rows,
    count(DISTINCT account_id) FILTER (failed) AS failed_accounts
FROM unnest([
    'no_link', 'no_rate', 'renamed', 'ad_without_campaign', 'audience_without_ad', 'asset_listed_twice',
    'video_without_asset'
]) AS checks(check_name)
LEFT JOIN outcomes USING (check_name)
GROUP BY ALL
