-- Holes and tails in each campaign's dates.
WITH followed AS (
    SELECT *, lead(date) OVER (PARTITION BY account_id, campaign_id ORDER BY date) AS next_date
    FROM current_campaign_days WHERE date <= '2024-06-30'
)
SELECT account_id, campaign_id, date + 1 AS gap_start, next_date - 1 AS gap_end,
    next_date - date - 1 AS missing_days, 'HOLE' AS gap_kind
FROM followed WHERE next_date > date + 1
UNION ALL
SELECT account_id, campaign_id, date + 1, DATE '2024-06-30', DATE '2024-06-30' - date, 'TAIL'
FROM followed WHERE next_date IS NULL AND date < '2024-06-30' AND campaign_status = 'ENABLED'
