-- Every account's chain of managers, walked one link at a time.
WITH RECURSIVE walks AS (
    SELECT account_id, account_id AS reached, [account_id] AS visited FROM ad_accounts
    UNION ALL
    SELECT walks.account_id, manager_id, list_append(visited, manager_id)
    FROM walks JOIN ad_accounts AS next ON next.account_id = reached
    WHERE NOT list_contains(visited, manager_id)
)
SELECT reached AS ancestor_id, account_id, CAST(len(visited) - 1 AS INTEGER) AS distance,
    reached NOT IN (SELECT account_id FROM ad_accounts WHERE manager_id IS NOT NULL) AS is_top
FROM walks
WHERE len(visited) > 1
