-- Every rate of every usable answer, marking those of the newest.
SELECT fetched_at, answer ->> '$.date' AS quoted_on, quote.key AS code,
    if(quote.type IN ('DOUBLE', 'BIGINT', 'UBIGINT'), TRY_CAST(quote.value AS DOUBLE), NULL) AS rate,
    fetched_at = (SELECT max(fetched_at) FROM usable_rate_answers) AS is_newest
FROM usable_rate_answers, json_each(answer, '$.usd') AS quote
