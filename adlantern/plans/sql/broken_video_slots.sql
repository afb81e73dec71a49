-- Video entries whose shape can't be known, with the first missing link.
SELECT account_id, campaign_id, ag_id, aga_id, CAST(slot_index AS INTEGER) AS slot_index,
    asset_text AS asset_id, video_id,
    CASE
        WHEN asset_text IS NULL THEN 'NO_REFERENCE'
        WHEN entry.asset_id IS NULL THEN 'NO_ASSET'
        WHEN video_id IS NULL THEN 'NO_VIDEO_ID'
        WHEN found IS NULL THEN 'NO_RESPONSE'
        WHEN NOT found THEN 'NOT_FOUND'
        WHEN (width > 0 AND height > 0) IS NOT TRUE THEN 'NO_SIZE'
    END AS problem
FROM video_entries AS entry
WHERE problem IS NOT NULL
