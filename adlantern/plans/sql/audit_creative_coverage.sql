-- The seven creative checks of each campaign.
SELECT DISTINCT account_id, campaign_id, campaign_name,
    has_image_plus_video = 'YES' AS image_plus_video_ok,
    dmaa_portrait_mkt_imgs_count >= 3 AS portrait_images_ok,
    dmaa_mkt_imgs_count >= 3 AS landscape_images_ok,
    portrait_video_count >= 3 AS portrait_videos_ok,
    landscape_video_count >= 3 AS landscape_videos_ok,
    dmaa_descriptions_count >= 3 AS descriptions_ok,
    aga_headlines_count >= 3 AS headlines_ok,
    CAST(list_sum(CAST([image_plus_video_ok, portrait_images_ok, landscape_images_ok, portrait_videos_ok,
        landscape_videos_ok, descriptions_ok, headlines_ok] AS INTEGER[])) AS INTEGER) AS checks_passed,
    CAST(list_sum([*COLUMNS('_count$')]) AS BIGINT) AS asset_count
FROM enrich_video_counts
