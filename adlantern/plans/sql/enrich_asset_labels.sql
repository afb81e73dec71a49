-- The asset report with every asset that an ad shows as a video labelled by its shape.
WITH shown AS (
    SELECT DISTINCT asset_text, coalesce(orientation, 'VERTICAL VIDEO') AS label
    FROM video_entries LEFT JOIN video_orientations USING (video_id)
)
SELECT report.* REPLACE (coalesce(label, asset_type_inferred) AS asset_type_inferred)
FROM assets_performance AS report LEFT JOIN shown ON asset_text = CAST(asset_id AS VARCHAR)
