-- Weekly totals of the current audience rows.
SELECT account_id, audience_type, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS row_count,
    CAST(coalesce(sum(COLUMNS('^(impressions|clicks|cost)$')), 0) AS BIGINT),
    coalesce(sum(conversions), 0) AS conversions, CAST(coalesce(sum(vt_conversions), 0) AS BIGINT) AS vt_conversions
FROM current_audience_days
GROUP BY 1, 2, 3
