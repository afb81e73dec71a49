-- Each campaign's video slots by orientation.
SELECT account_id, campaign_id, count(*) FILTER (aspect_ratio > 1) AS landscape_video_count,
    count(*) FILTER (aspect_ratio = 1) AS square_video_count,
    count(*) FILTER (aspect_ratio < 1) AS portrait_video_count, count(*) - count(aspect_ratio) AS unknown_count
FROM video_entries
WHERE asset_text IS NOT NULL
GROUP BY ALL
