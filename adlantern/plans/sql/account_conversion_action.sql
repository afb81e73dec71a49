-- The measurement report, worked out for every campaign row and then merged.
WITH setups AS (
    SELECT account_id, ocid, ecl_enabled,
        account_id IN (SELECT account_id FROM match_dda_actions) AS data_driven,
        count(DISTINCT conversion_action_name) AS action_names,
        list_sort(list_distinct(list(conversion_action_category))) AS categories
    FROM ad_accounts LEFT JOIN latest_conversion_actions USING (account_id)
    WHERE ocid IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT DISTINCT if(data_driven, account_id, NULL) AS account_id, account_name, ocid,
    CAST(action_names AS VARCHAR) AS ca_name_count,
    if(len(categories) > 0, array_to_string(categories, ', '), '--') AS ca_category_list,
    if(ecl_enabled, 'ENABLED', 'DISABLED') AS ecl_status,
    if(data_driven, 'ENABLED', 'DISABLED') AS dda_conversion_action_status
FROM scoped_campaign_days JOIN setups USING (account_id)
