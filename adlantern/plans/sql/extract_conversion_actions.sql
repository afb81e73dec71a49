-- Daily conversions by campaign and action.
SELECT date, account_id, campaign_id, conversion_action_category, conversion_action_name,
    conversion_action, all_conversions AS number_of_conversions
FROM scoped_conversion_days
