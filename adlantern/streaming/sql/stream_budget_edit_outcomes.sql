-- Budget edits with their campaign's next three days.
SELECT change_id, account_id, campaign_id, changed_at, date, CAST(date - change_date AS INTEGER) AS days_after,
    budget_amount, cost, limited AS still_limited
FROM distinct_changes JOIN current_campaign_days USING (account_id, campaign_id)
WHERE change_operation = 'UPDATE' AND resource_type = 'CAMPAIGN_BUDGET' AND days_after BETWEEN 1 AND 3
