-- Accounts with a current, live campaign row of any date.
SELECT DISTINCT account_id
FROM current_campaign_days
WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
