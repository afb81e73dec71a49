-- The exact counts that the activity sketches estimate.
WITH served AS (
    SELECT DISTINCT channel_type, date, asset_id, campaign_id FROM asset_days WHERE impressions > 0
)
SELECT day.*, count(DISTINCT asset_id) FILTER (served.date = day.date) AS assets_1,
    count(DISTINCT asset_id) AS assets_28, count(DISTINCT campaign_id) AS campaigns_28
FROM (SELECT DISTINCT channel_type, date FROM served) AS day
JOIN served ON served.channel_type IS NOT DISTINCT FROM day.channel_type
WHERE day.date - served.date BETWEEN 0 AND 27
GROUP BY 1, 2
