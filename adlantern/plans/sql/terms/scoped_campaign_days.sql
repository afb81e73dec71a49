-- The window's campaign rows of active accounts on the reported channel, paused ones included.
SELECT *
FROM current_campaign_days SEMI JOIN discover_accounts USING (account_id)
WHERE channel_type = 'DEMAND_GEN' AND date BETWEEN '2024-04-02' AND '2024-06-30'
