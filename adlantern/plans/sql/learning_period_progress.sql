-- Each campaign's way to its first 50 conversions.
WITH periods AS (
    SELECT account_id, campaign_id, min(date) AS first_date,
        min(date) FILTER (round(collected, 6) >= 50) AS reached_date, coalesce(reached_date, max(date)) AS end_date
    FROM (
        SELECT *, sum(conversions) OVER (PARTITION BY account_id, campaign_id ORDER BY date) AS collected
        FROM current_campaign_days
    )
    GROUP BY 1, 2
), edited AS (
    SELECT periods.*, count(*) FILTER (change_operation = 'UPDATE' AND change_date BETWEEN first_date AND end_date)
        AS edits
    FROM periods LEFT JOIN distinct_changes USING (account_id, campaign_id) GROUP BY ALL
)
SELECT account_id, campaign_id, first_date, reached_date, end_date - first_date + 1 AS learning_days,
    coalesce(sum(conversions), 0) AS conversions, coalesce(sum(cost), 0) / 1e6 AS cost, edits
FROM edited JOIN current_campaign_days USING (account_id, campaign_id)
WHERE date <= end_date
GROUP BY ALL
