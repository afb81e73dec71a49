-- Each video's shape according to its newest usable answer.
SELECT video_id, found, width, height,
    CASE
        WHEN NOT found THEN 0
        WHEN height = 0 THEN if(width > 0, CAST('infinity' AS DOUBLE), NULL)
        WHEN (8 * width) % height = 0 THEN floor(100 * width / height + 0.5) / 100
        ELSE CAST(printf('%.2f', width / height) AS DOUBLE)
    END AS aspect_ratio,
    CASE sign(aspect_ratio - 1) WHEN 0 THEN 'SQUARE' WHEN 1 THEN 'HORIZONTAL' ELSE 'VERTICAL' END
        || ' VIDEO' AS orientation
FROM parse_video_metadata
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY video_id)
