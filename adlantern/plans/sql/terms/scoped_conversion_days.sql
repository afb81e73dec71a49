-- The window's categorised conversions of live campaigns in active accounts.
SELECT *
FROM current_conversion_days SEMI JOIN discover_accounts USING (account_id)
WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND date BETWEEN '2024-04-02' AND '2024-06-30' AND conversion_action_category <> 'DEFAULT'
