-- What each usable answer of the video service said.
SELECT DISTINCT video_id, fetched_at, json_array_length(answer, '$.items') > 0 AS found,
    TRY_CAST(regexp_extract(answer ->> '$.items[0].player.embedWidth', '^[0-9]+$') AS BIGINT) AS width,
    TRY_CAST(regexp_extract(answer ->> '$.items[0].player.embedHeight', '^[0-9]+$') AS BIGINT) AS height
FROM (SELECT *, if(json_valid(body), body, NULL) AS answer FROM video_responses)
WHERE status_code = 200 AND json_type(answer, '$.items') = 'ARRAY'
