-- The entries of each campaign's different video lists, once per listing of their asset.
SELECT entry.*, listing.video_id, CAST(0 AS DOUBLE) AS aspect_ratio
FROM (SELECT account_id, campaign_id, unnest(asset_ids) AS asset_id FROM distinct_video_lists) AS entry
LEFT JOIN extract_video_assets AS listing ON entry.asset_id = CAST(listing.asset_id AS VARCHAR)
