-- Data-driven actions that are among any account's latest actions.
SELECT conversion_action_id, * EXCLUDE conversion_action_id
FROM extract_dda_actions
WHERE CAST(conversion_action_id AS VARCHAR) IN (SELECT action_id FROM latest_conversion_actions)
