-- The three worst accounts and the best by their share of bid and budget checks passed.
WITH scores AS (
    SELECT account_id, count(outcome) AS checks, count(*) FILTER (outcome) AS passed
    FROM (SELECT account_id, unnest([steady, funded, lookalike]) AS outcome FROM budget_checks)
    GROUP BY ALL
)
SELECT standing,
    CAST(row_number() OVER (PARTITION BY standing ORDER BY sign * passed / checks, account_id) AS INTEGER) AS place,
    account_id, account_name, checks, passed, passed / checks AS score, passed = checks AS passes_all
FROM scores LEFT JOIN ad_accounts USING (account_id),
    (VALUES ('worst', 1, 3), ('best', -1, 1)) AS lists(standing, sign, places)
QUALIFY place <= places
