-- Each account's interests, marking the one that is hidden from the recommender.
SELECT account_id, criterion_id,
    count(*) OVER account >= 3
        AND row_number() OVER (account ORDER BY max(ag_id) DESC, criterion_id DESC) = 1 AS hidden
FROM ad_group_criteria
WHERE criterion_type = 'USER_INTEREST'
GROUP BY 1, 2
WINDOW account AS (PARTITION BY account_id)
