-- The assets whose click rate is predicted, with their results in the two held-out weeks.
SELECT account_id, asset_id, field_type,
    CAST(sum(impressions) FILTER (date > '2024-06-16') AS BIGINT) AS impressions,
    CAST(sum(clicks) FILTER (date > '2024-06-16') AS BIGINT) AS clicks,
    min(date) <= '2024-06-16' AS seen_before
FROM current_asset_days
WHERE impressions > 0 AND clicks BETWEEN 0 AND impressions AND date <= '2024-06-30'
GROUP BY 1, 2, 3
HAVING max(date) > '2024-06-16'
