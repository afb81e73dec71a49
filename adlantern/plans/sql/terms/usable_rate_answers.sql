-- The rate service's answers that came with status 200 and a whole object of rates.
SELECT fetched_at, answer
FROM (SELECT fetched_at, status_code, if(json_valid(body), body, NULL) AS answer FROM rate_responses)
WHERE status_code = 200 AND json_type(answer, '$.usd') = 'OBJECT'
