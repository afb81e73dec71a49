-- Each manager's totals over the daily rows of its whole subtree.
WITH subtrees AS (
    SELECT ancestor_id, account_id FROM manager_account_tree
    UNION ALL
    SELECT account_id, account_id FROM ad_accounts
), totals AS (
    SELECT ancestor_id, count(DISTINCT account_id) AS accounts, count(DISTINCT campaign_id) AS campaigns,
        count(DISTINCT campaign_id) FILTER (limited) AS limited_campaigns,
        coalesce(sum(cost / 1e6 / rate), 0) AS cost_usd, coalesce(sum(conversions), 0) AS conversions,
        count(DISTINCT account_id) FILTER (date IS NOT NULL AND rate IS NULL) AS unrated_accounts
    FROM subtrees LEFT JOIN scoped_campaign_days USING (account_id) LEFT JOIN account_rates USING (account_id)
    GROUP BY ALL
)
SELECT account_id, account_name, totals.* EXCLUDE ancestor_id
FROM ad_accounts JOIN totals ON ancestor_id = account_id
WHERE is_manager
