-- The different actions on each account's latest day.
SELECT DISTINCT account_id, action_id, conversion_action_name, conversion_action_category, date
FROM scoped_conversion_days
QUALIFY date = max(date) OVER (PARTITION BY account_id)
