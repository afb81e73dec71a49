-- The difference between two full rebuilds, for 2024-06-30 and for 2024-07-01.
WITH states AS (
    SELECT *
    FROM campaign_days, (VALUES (DATE '2024-06-30'), (DATE '2024-07-01')) AS runs(run_date)
    WHERE CAST(fetched_at AS DATE) <= run_date AND run_date - date BETWEEN 1 AND 90
    QUALIFY row_number() OVER (PARTITION BY run_date, campaign_id, date ORDER BY fetched_at DESC) = 1
        AND channel_type = 'DEMAND_GEN'
)
SELECT campaign_id, date, coalesce(later.account_id, earlier.account_id) AS account_id,
    CASE WHEN earlier.run_date IS NULL THEN 'INSERT' WHEN later.run_date IS NULL THEN 'DELETE' ELSE 'UPDATE' END
        AS change_kind,
    earlier.cost AS old_cost, later.cost AS new_cost,
    earlier.conversions AS old_conversions, later.conversions AS new_conversions
FROM (FROM states WHERE run_date = '2024-06-30') AS earlier
FULL JOIN (FROM states WHERE run_date = '2024-07-01') AS later USING (campaign_id, date)
WHERE earlier.fetched_at IS DISTINCT FROM later.fetched_at
