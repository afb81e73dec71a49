-- Each campaign's different non-empty lists of video assets.
SELECT DISTINCT account_id, campaign_id,
    [string_split(video.asset, '/')[-1] FOR video IN video_ad.videos IF video.asset IS NOT NULL] AS asset_ids
FROM scoped_ads
WHERE len(asset_ids) > 0
