-- The patched coverage report under readable names.
SELECT * EXCLUDE (campaign_id, account_id, ocid)
FROM enrich_video_counts AS digest (
    campaign_id, campaign_name, account_name, has_product_feed, account_id, ocid, descriptions, headlines,
    square_images, landscape_images, logos, portrait_images, landscape_videos, square_videos,
    portrait_videos, has_image_plus_video
)
