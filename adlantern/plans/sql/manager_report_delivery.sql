-- What each manager gets of each report: the rows of its own account and of all accounts below it.
WITH report_rows(report, account_id, ocid, cost) AS (
    SELECT 'campaign_data', account_id, ocid, cost FROM campaign_data
    UNION ALL
    SELECT 'campaigns_assets_count', account_id, ocid, NULL FROM enrich_video_counts
    UNION ALL
    SELECT 'account_conversion_action', account_id, ocid, NULL FROM account_conversion_action
    UNION ALL
    SELECT 'audience_performance', account_id, ocid, NULL FROM audience_performance
    UNION ALL
    SELECT 'assets_performance', account_id, ocid, NULL FROM enrich_asset_labels
), only_holders AS (
    SELECT ocid, min(account_id) AS holder_id FROM ad_accounts GROUP BY ocid HAVING count(*) = 1
), due(manager_id, owner_id) AS (
    SELECT account_id, account_id FROM ad_accounts WHERE is_manager
    UNION
    SELECT ancestor_id, account_id FROM manager_account_tree
    WHERE ancestor_id IN (SELECT account_id FROM ad_accounts WHERE is_manager)
)
SELECT manager_id, report, count(*) AS row_count, count(DISTINCT owner_id) AS accounts, sum(cost) AS cost_usd
FROM report_rows
LEFT JOIN only_holders USING (ocid)
JOIN due ON owner_id = coalesce(account_id, holder_id)
GROUP BY ALL
