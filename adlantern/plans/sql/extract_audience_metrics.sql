-- The window's audience results of live campaigns in active accounts.
SELECT date, campaign_id, account_id, ag_id, impressions, clicks, cost, conversions, conversions_value,
    vt_conversions, roas, criterion_id, audience_type, audience_name
FROM current_audience_days SEMI JOIN discover_accounts USING (account_id)
WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
    AND date BETWEEN '2024-04-02' AND '2024-06-30'
