-- Enabled conversion actions with data-driven attribution.
SELECT DISTINCT account_id, attribution_model AS dda_conversion_action, conversion_action_name,
    conversion_action_id
FROM conversion_actions SEMI JOIN discover_accounts USING (account_id)
WHERE action_status = 'ENABLED' AND attribution_model = 'DATA_DRIVEN'
