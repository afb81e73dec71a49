-- The weeks before and after each edit day.
WITH edited AS (
    SELECT account_id, campaign_id, change_date AS edit_date, count(*) AS edits
    FROM distinct_changes WHERE change_operation = 'UPDATE' AND campaign_id IS NOT NULL GROUP BY ALL
), around AS (
    SELECT *, edit_date - date BETWEEN 1 AND 7 AS earlier, date - edit_date BETWEEN 1 AND 7 AS later
    FROM edited LEFT JOIN current_campaign_days USING (account_id, campaign_id)
)
SELECT account_id, campaign_id, edit_date, edits,
    count(*) FILTER (earlier) AS days_before, count(*) FILTER (later) AS days_after,
    coalesce(sum(cost) FILTER (earlier), 0) / 1e6 AS cost_before,
    coalesce(sum(cost) FILTER (later), 0) / 1e6 AS cost_after,
    cost_before / nullif(sum(conversions) FILTER (earlier), 0) AS cpa_before,
    cost_after / nullif(sum(conversions) FILTER (later), 0) AS cpa_after
FROM around
GROUP BY 1, 2, 3, 4
