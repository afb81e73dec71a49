-- The coverage report while every video still counts as a portrait.
WITH lists AS (
    SELECT account_id, campaign_id, campaign_name,
        CAST(coalesce(sum(len(COLUMNS('_images|descriptions|headlines'))), 0) AS BIGINT)
    FROM (SELECT account_id, campaign_id, campaign_name, multi_asset_ad.* FROM scoped_ads)
    GROUP BY 1, 2, 3
), contexts AS (
    SELECT DISTINCT campaign_id, account_name,
        if(NOT shopping.disable_product_feed AND shopping.merchant_id IS NOT NULL, 'YES', 'NO') AS feed
    FROM scoped_campaign_days
), videos AS (
    SELECT campaign_id, count(*) AS entries FROM video_aspect_ratio GROUP BY ALL
)
SELECT campaign_id, campaign_name, contexts.account_name, feed AS has_product_feed, account_id, ocid,
    descriptions AS dmaa_descriptions_count, headlines AS aga_headlines_count,
    square_images AS dmaa_square_mkt_imgs_count, landscape_images AS dmaa_mkt_imgs_count,
    logo_images AS dmaa_logo_imgs_count, portrait_images AS dmaa_portrait_mkt_imgs_count,
    CAST(0 AS BIGINT) AS landscape_video_count, CAST(0 AS BIGINT) AS square_video_count,
    coalesce(entries, 0) AS portrait_video_count,
    if(square_images + logo_images + portrait_images > 0 AND entries > 0, 'YES', 'NO') AS has_image_plus_video
FROM lists
JOIN contexts USING (campaign_id)
JOIN ad_accounts USING (account_id)
LEFT JOIN videos USING (campaign_id)
WHERE ocid IS NOT NULL
