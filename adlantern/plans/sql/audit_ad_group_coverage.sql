-- The formats of which an ad group has fewer than three different creatives.
WITH still AS (
    SELECT account_id, campaign_id, ag_id,
        flatten(list([string_split(name, '/')[-1] FOR name IN dmaa_portrait_mkt_imgs])) AS portrait_images,
        flatten(list([string_split(name, '/')[-1] FOR name IN dmaa_mkt_imgs])) AS landscape_images,
        flatten(list([line.text FOR line IN list_concat(dmaa_descriptions, dvra_descriptions)])) AS descriptions,
        flatten(list([line.text FOR line IN list_concat(aga_headlines, dvra_headlines)])) AS headlines
    FROM extract_ads GROUP BY ALL
), moving AS (
    SELECT account_id, campaign_id, ag_id,
        list(asset_text) FILTER (aspect_ratio > 0 AND aspect_ratio < 1) AS portrait_videos,
        list(asset_text) FILTER (aspect_ratio > 1) AS landscape_videos
    FROM video_entries GROUP BY ALL
), counted AS (
    SELECT account_id, campaign_id, ag_id, CAST(coalesce(list_unique(COLUMNS('s$')), 0) AS BIGINT)
    FROM still LEFT JOIN moving USING (account_id, campaign_id, ag_id)
)
SELECT *, 3 - present AS missing
FROM (UNPIVOT counted ON COLUMNS('s$') INTO NAME asset_format VALUE present)
WHERE present < 3
