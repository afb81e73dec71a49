-- Each active account's newest 10,000 edits of the last 28 days.
SELECT account_id, changed_at AS date, campaign_id
FROM distinct_changes SEMI JOIN discover_accounts USING (account_id)
WHERE change_operation = 'UPDATE' AND channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND changed_at BETWEEN '2024-06-03 00:00:00' AND '2024-07-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, campaign_id NULLS LAST) <= 10000
