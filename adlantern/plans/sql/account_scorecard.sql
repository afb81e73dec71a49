-- One overview line per account.
WITH spend AS (
    SELECT account_id, count(DISTINCT campaign_id) AS campaigns, sum(cost / 1e6 / rate) AS cost_usd,
        sum(conversions) AS conversions
    FROM scoped_campaign_days LEFT JOIN account_rates USING (account_id) GROUP BY ALL
), adoption AS (
    SELECT account_id, avg(CAST(steady AS INTEGER)) AS steady_bid_share,
        avg(CAST(funded AS INTEGER)) AS budget_share, avg(CAST(lookalike AS INTEGER)) AS lookalike_share
    FROM budget_checks GROUP BY ALL
)
SELECT account_id, account_name, campaigns, cost_usd, conversions, steady_bid_share, budget_share, lookalike_share,
    (SELECT avg(checks_passed) / 7 FROM audit_creative_coverage WHERE account_id = spend.account_id)
        AS creative_share,
    ecl_enabled IS TRUE AS ecl_enabled,
    (SELECT count(*) FROM extract_dda_actions WHERE account_id = spend.account_id) AS dda_actions
FROM spend JOIN adoption USING (account_id) LEFT JOIN ad_accounts USING (account_id)
