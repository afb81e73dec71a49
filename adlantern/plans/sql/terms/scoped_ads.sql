-- Enabled ads of live campaigns in active accounts.
SELECT DISTINCT *
FROM ad_group_ads SEMI JOIN discover_accounts USING (account_id)
WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND ad_status = 'ENABLED'
