-- Every two campaigns of an account, compared on their images and videos.
WITH sets AS (
    SELECT account_id, campaign_id, list(DISTINCT asset_text) AS media
    FROM shown_media GROUP BY ALL HAVING len(media) >= 3
)
SELECT account_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b,
    len(list_intersect(a.media, b.media)) AS shared_assets, shared_assets / list_unique(a.media || b.media) AS jaccard
FROM sets AS a JOIN sets AS b USING (account_id)
WHERE a.campaign_id < b.campaign_id AND jaccard >= 0.5
