-- Every entry of a serving ad's video list, followed as far as its video's shape.
SELECT *
FROM (
    SELECT account_id, campaign_id, ag_id, aga_id,
        generate_subscripts(video_ad.videos, 1) - 1 AS slot_index,
        string_split(unnest(video_ad.videos).asset, '/')[-1] AS asset_text
    FROM scoped_ads
)
LEFT JOIN asset_shapes USING (asset_text)
