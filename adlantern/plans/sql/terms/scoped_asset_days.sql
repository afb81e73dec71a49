-- The window's asset rows of active accounts that cost something on the reported channel.
SELECT *
FROM current_asset_days SEMI JOIN discover_accounts USING (account_id)
WHERE channel_type = 'DEMAND_GEN' AND date BETWEEN '2024-04-02' AND '2024-06-30' AND cost > 0
