-- Enabled actions without a record in the last two weeks.
SELECT action.account_id, conversion_action_id, action.conversion_action_name, max(date) AS last_date,
    DATE '2024-07-01' - max(date) AS silent_days, coalesce(sum(all_conversions), 0) AS past_conversions,
    count(DISTINCT campaign_id) AS campaigns
FROM (SELECT DISTINCT * FROM conversion_actions WHERE action_status = 'ENABLED') AS action
LEFT JOIN current_conversion_days AS day
    ON day.account_id = action.account_id AND action_id = CAST(conversion_action_id AS VARCHAR)
    AND all_conversions > 0
GROUP BY 1, 2, 3
HAVING count(*) FILTER (date >= '2024-06-17') = 0
