-- The bid and budget report by names and day.
SELECT campaign_name, account_name, date, max(budget_amount) AS budget_amount,
    sum(COLUMNS('^(cost|conversions)$')), avg(tcpa) AS cpa
FROM campaign_data
GROUP BY ALL
