-- Accounts and tools with at least half a percent of all events.
SELECT account_id, client_type, count(*) AS edits, (SELECT count(*) FROM distinct_changes) AS total_edits
FROM distinct_changes
GROUP BY 1, 2
HAVING 200 * count(*) >= (SELECT count(*) FROM distinct_changes)
