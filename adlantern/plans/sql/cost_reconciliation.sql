-- Campaign cost against summed audience cost.
SELECT account_id, campaign_id, date, campaign_cost, audience_cost,
    coalesce(campaign_cost, 0) - coalesce(audience_cost, 0) AS difference, coalesce(parts, 0) AS audience_rows,
    CASE
        WHEN campaign_cost IS NULL THEN 'NO_CAMPAIGN_ROW'
        WHEN audience_cost IS NULL THEN 'NO_AUDIENCE_ROWS'
        ELSE if(difference > 0, 'UNATTRIBUTED', 'OVERCOUNTED')
    END AS finding
FROM (SELECT account_id, campaign_id, date, coalesce(cost, 0) AS campaign_cost FROM current_campaign_days)
FULL JOIN (
    SELECT account_id, campaign_id, date, CAST(coalesce(sum(cost), 0) AS BIGINT) AS audience_cost, count(*) AS parts
    FROM current_audience_days GROUP BY ALL
) USING (account_id, campaign_id, date)
WHERE difference <> 0
