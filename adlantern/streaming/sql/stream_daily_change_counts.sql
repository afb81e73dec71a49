-- Edits per live campaign and day.
SELECT account_id, campaign_id, change_date, count(*) AS change_count,
    min(changed_at) AS first_change, max(changed_at) AS last_change
FROM distinct_changes
WHERE change_operation = 'UPDATE' AND channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
GROUP BY ALL
