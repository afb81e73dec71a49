-- The three best converting assets per account and field type.
WITH sums AS (
    SELECT account_id, field_type, asset_id, coalesce(sum(conversions), 0) AS conversions,
        CAST(coalesce(sum(clicks), 0) AS BIGINT) AS clicks, sum(cost) / 1e6 AS cost,
        count(DISTINCT campaign_id) AS campaigns, min(image_url) AS image_url
    FROM scoped_asset_days GROUP BY ALL
)
SELECT account_id, field_type,
    CAST(row_number() OVER (
        PARTITION BY account_id, field_type ORDER BY round(conversions, 6) DESC, clicks DESC, asset_id
    ) AS INTEGER) AS place,
    * EXCLUDE (account_id, field_type)
FROM sums
QUALIFY place <= 3
