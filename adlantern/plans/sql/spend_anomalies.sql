-- Days far from the median of the 28 days before.
WITH histories AS (
    SELECT account_id, campaign_id, day.date, day.cost, list(CAST(past.cost AS DOUBLE)) AS costs,
        median(CAST(past.cost AS DOUBLE)) AS median_cost
    FROM current_campaign_days AS day JOIN current_campaign_days AS past USING (account_id, campaign_id)
    WHERE day.date - past.date BETWEEN 1 AND 28 AND day.date <= '2024-06-30' AND past.cost IS NOT NULL
    GROUP BY ALL
)
SELECT account_id, campaign_id, date, cost, len(costs) AS history_days, median_cost,
    list_median([abs(earlier - median_cost) FOR earlier IN costs]) AS mad,
    if(cost > median_cost, 'SPIKE', 'DROP') AS direction
FROM histories
WHERE history_days >= 7 AND mad > 0 AND abs(cost - median_cost) > 5 * mad
