-- Lookalike criteria with the number at the end of their list's name.
SELECT criterion_id, TRY_CAST(regexp_extract(user_list, '(^|/)([0-9]+)$', 2) AS BIGINT) AS user_list_id
FROM scoped_lookalikes
