-- Every event of the edit log once.
SELECT DISTINCT *, CAST(changed_at AS DATE) AS change_date FROM change_events
