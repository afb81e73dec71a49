-- The latest fetch of each audience in an ad group and day.
SELECT *
FROM audience_days
QUALIFY row_number() OVER (PARTITION BY ag_id, criterion_id, date ORDER BY fetched_at DESC) = 1
