-- Serving ads with their creative lists as columns.
SELECT aga_id, aga_type,
    [image.asset FOR image IN multi_asset_ad.portrait_images] AS dmaa_portrait_mkt_imgs,
    [image.asset FOR image IN multi_asset_ad.square_images] AS dmaa_square_mkt_imgs,
    [image.asset FOR image IN multi_asset_ad.landscape_images] AS dmaa_mkt_imgs,
    [image.asset FOR image IN multi_asset_ad.logo_images] AS dmaa_logo_imgs,
    multi_asset_ad.descriptions AS dmaa_descriptions,
    multi_asset_ad.headlines AS aga_headlines,
    [video.asset FOR video IN video_ad.videos] AS dvra_videos,
    video_ad.long_headlines AS dvra_long_headlines,
    video_ad.logo_images AS dvra_logo_imgs,
    video_ad.descriptions AS dvra_descriptions,
    video_ad.headlines AS dvra_headlines,
    account_id, campaign_id, ag_id, campaign_name,
    channel_controls.channel_config AS cc_config,
    channel_controls.channel_strategy AS cc_strategy
FROM scoped_ads
