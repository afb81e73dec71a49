-- The three bid and budget checks of each campaign.
SELECT account_id, campaign_id,
    (account_id, campaign_id) NOT IN (SELECT (account_id, campaign_id) FROM audit_bid_changes) AS steady,
    budget.passed AS funded, audience.passed AS lookalike
FROM audit_budget_floor AS budget JOIN audit_lookalikes AS audience USING (account_id, campaign_id)
