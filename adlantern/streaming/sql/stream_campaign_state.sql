-- Each campaign's latest day.
SELECT campaign_id, account_id, date, campaign_name, campaign_status, budget_amount / 1e6 / rate AS budget_usd,
    troas, tcpa / 1e6 AS tcpa, if(limited, 'YES', 'NO') AS is_limited_by_budget
FROM current_campaign_days LEFT JOIN account_rates USING (account_id)
QUALIFY date = max(date) OVER (PARTITION BY campaign_id)
