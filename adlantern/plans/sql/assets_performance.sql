-- The asset report, with each daily row repeated once per listing of its asset.
WITH display_names(field_type, label) AS (
    VALUES ('SQUARE_MARKETING_IMAGE', 'SQUARE IMAGE'), ('PORTRAIT_MARKETING_IMAGE', 'VERTICAL IMAGE'),
        ('MARKETING_IMAGE', 'HORIZONTAL IMAGE'), ('BUSINESS_NAME', 'BUSINESS NAME'),
        ('UNKNOWN', 'CALL TO ACTION')
)
SELECT day.account_id, ocid, day.account_name, campaign_id, campaign_name, date, asset_id,
    if(field_type = 'YOUTUBE_VIDEO', 'http://thumbs.example/vi/' || video_id || '/hqdefault.jpg', day.image_url)
        AS image_url,
    coalesce(label, field_type) AS asset_type_inferred,
    CAST(sum(COLUMNS('^(impressions|clicks)$')) AS BIGINT), sum(COLUMNS('^conversions')),
    sum(ctr) AS ctr, sum(cost) / 1e6 AS cost
FROM scoped_asset_days AS day
JOIN ad_accounts USING (account_id)
LEFT JOIN (SELECT asset_id, video_id FROM extract_video_assets) USING (asset_id)
LEFT JOIN display_names USING (field_type)
WHERE ocid IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, video_id, day.image_url, field_type, label
