-- The latest fetch of each campaign, action and day, with the action's id as text.
SELECT *, string_split(conversion_action, '/')[if(ends_with(conversion_action, '/'), -2, -1)] AS action_id
FROM conversion_days
QUALIFY row_number() OVER (PARTITION BY campaign_id, conversion_action, date ORDER BY fetched_at DESC) = 1
