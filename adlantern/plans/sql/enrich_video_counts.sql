-- The coverage report with every video slot counted by its real shape.
WITH shapes AS (
    SELECT account_id, campaign_id, count(*) FILTER (aspect_ratio > 1) AS wide,
        count(*) FILTER (aspect_ratio = 1) AS square, count(*) FILTER (aspect_ratio < 1) AS tall
    FROM video_entries GROUP BY ALL
)
SELECT report.* REPLACE (
    coalesce(wide, 0) AS landscape_video_count,
    coalesce(square, 0) AS square_video_count,
    coalesce(tall, 0) AS portrait_video_count,
    if(dmaa_square_mkt_imgs_count + dmaa_logo_imgs_count + dmaa_portrait_mkt_imgs_count > 0
        AND wide + square + tall > 0, 'YES', 'NO') AS has_image_plus_video
)
FROM campaigns_assets_count AS report LEFT JOIN shapes USING (account_id, campaign_id)
