-- All edits of the last 28 days per live campaign and day.
SELECT account_id, campaign_id, change_date AS date, count(*) AS edits
FROM distinct_changes SEMI JOIN discover_accounts USING (account_id)
WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND change_operation = 'UPDATE'
    AND changed_at BETWEEN TIMESTAMP '2024-06-03' AND TIMESTAMP '2024-07-01'
GROUP BY ALL
