-- Proposed budgets. A campaign rises above the floor if the account can afford the price at which
-- it would just reach the floor.
WITH funded AS (
    SELECT account_id, campaign_id,
        max(budget_amount / 1e6 / rate) FILTER (date = '2024-06-30' AND campaign_status = 'ENABLED') AS budget_usd,
        greatest(sum(conversions), 0) AS conversions
    FROM scoped_campaign_days JOIN account_rates USING (account_id)
    GROUP BY 1, 2
    HAVING budget_usd > 0
), judged AS (
    SELECT *, conversions > 0 AND (
        SELECT sum(greatest(100, 100 * other.conversions / own.conversions)) <= sum(other.budget_usd)
        FROM funded AS other WHERE other.account_id = own.account_id
    ) AS rises
    FROM funded AS own
)
SELECT * EXCLUDE rises,
    CASE
        WHEN NOT bool_or(rises) OVER account THEN avg(budget_usd) OVER account
        WHEN NOT rises THEN 100
        ELSE conversions * sum(budget_usd - if(rises, 0, 100)) OVER account
            / sum(conversions) FILTER (rises) OVER account
    END AS proposed_usd
FROM judged
WINDOW account AS (PARTITION BY account_id)
