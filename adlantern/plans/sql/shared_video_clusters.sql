-- Clusters of campaigns, from spreading the smallest id along shared videos.
WITH RECURSIVE uses AS (
    SELECT DISTINCT campaign_id, video_id FROM video_entries WHERE video_id IS NOT NULL
), reached AS (
    SELECT campaign_id, campaign_id AS origin FROM uses
    UNION
    SELECT other.campaign_id, origin
    FROM reached JOIN uses USING (campaign_id) JOIN uses AS other USING (video_id)
    WHERE origin < other.campaign_id
), clustered AS (
    SELECT campaign_id, min(origin) AS cluster_id FROM reached GROUP BY ALL
)
SELECT DISTINCT campaign_id, count(*) OVER (PARTITION BY campaign_id) AS videos, cluster_id,
    count(DISTINCT campaign_id) OVER (PARTITION BY cluster_id) AS cluster_campaigns,
    count(DISTINCT video_id) OVER (PARTITION BY cluster_id) AS cluster_videos
FROM clustered JOIN uses USING (campaign_id)
