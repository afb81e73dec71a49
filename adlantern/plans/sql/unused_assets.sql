-- Library images and videos that no enabled ad shows.
SELECT asset.account_id, asset_id, asset_type,
    if(count(asset_text) > 0, 'ONLY_INACTIVE_ADS', 'IN_NO_AD') AS reason,
    (
        SELECT max(date) FROM current_asset_days AS day
        WHERE day.account_id = asset.account_id AND day.asset_id = asset.asset_id AND impressions > 0
    ) AS last_served
FROM ad_assets AS asset
LEFT JOIN shown_media AS slot ON slot.account_id = asset.account_id AND asset_text = CAST(asset_id AS VARCHAR)
WHERE asset_type IN ('IMAGE', 'YOUTUBE_VIDEO')
GROUP BY 1, 2, 3
HAVING count(*) FILTER (ad_status = 'ENABLED' AND campaign_status = 'ENABLED') = 0
