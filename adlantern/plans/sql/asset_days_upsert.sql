-- The asset export's current rows, taken all at once and summed by account and day.
SELECT account_id, date, count(*) AS row_count, CAST(sum(COLUMNS('^(impressions|clicks|cost)$')) AS BIGINT),
    sum(conversions) AS conversions, max(fetched_at) AS last_fetched_at
FROM current_asset_days
GROUP BY 1, 2
