-- Sessions, from comparing every event with the one before it.
WITH marked AS (
    SELECT *, (changed_at < lag(changed_at) OVER editor + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM distinct_changes
    WINDOW editor AS (PARTITION BY account_id, client_type ORDER BY changed_at)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY account_id, client_type ORDER BY changed_at) AS session
    FROM marked
)
SELECT account_id, client_type, min(changed_at) AS session_start, max(changed_at) AS session_end,
    count(*) AS edits, count(DISTINCT campaign_id) AS campaigns,
    count(*) FILTER (resource_type = 'CAMPAIGN_BUDGET') AS budget_edits
FROM numbered
GROUP BY account_id, client_type, session
