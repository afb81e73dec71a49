-- The active accounts' video assets.
SELECT DISTINCT account_id, asset_id, video_id
FROM ad_assets SEMI JOIN discover_accounts USING (account_id)
WHERE asset_type = 'YOUTUBE_VIDEO'
