-- Every two campaigns of an account, compared on their user lists.
WITH sets AS (
    SELECT account_id, campaign_id, list(DISTINCT criterion_id) AS lists
    FROM ad_group_criteria WHERE criterion_type = 'USER_LIST' AND criterion_status = 'ENABLED' GROUP BY ALL
)
SELECT account_id, a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, len(a.lists) AS lists_a,
    len(b.lists) AS lists_b, len(list_intersect(a.lists, b.lists)) AS shared_lists,
    shared_lists / list_unique(a.lists || b.lists) AS jaccard
FROM sets AS a JOIN sets AS b USING (account_id)
WHERE a.campaign_id < b.campaign_id AND shared_lists > 0
