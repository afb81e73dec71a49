-- Every image and video slot of every ad, whatever its status.
SELECT *
FROM (
    SELECT account_id, campaign_id, ad_status, campaign_status,
        string_split(unnest(list_concat(
            multi_asset_ad.portrait_images, multi_asset_ad.square_images, multi_asset_ad.landscape_images,
            multi_asset_ad.logo_images, video_ad.videos, video_ad.logo_images
        )).asset, '/')[-1] AS asset_text
    FROM ad_group_ads
)
WHERE asset_text IS NOT NULL
