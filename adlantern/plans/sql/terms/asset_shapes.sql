-- Each video asset's one video, and what is known of its shape.
SELECT asset_id, CAST(asset_id AS VARCHAR) AS asset_text, video_id, found, width, height, aspect_ratio
FROM (SELECT asset_id, min(nullif(video_id, '')) AS video_id FROM extract_video_assets GROUP BY ALL)
LEFT JOIN video_orientations USING (video_id)
