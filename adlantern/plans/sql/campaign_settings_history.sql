-- Versions of each campaign's budget and bidding settings.
WITH openings AS (
    SELECT *, row_number() OVER timeline AS position, count(*) OVER (PARTITION BY account_id, campaign_id) AS days
    FROM current_campaign_days
    WINDOW timeline AS (PARTITION BY account_id, campaign_id ORDER BY date)
    QUALIFY (budget_amount, bidding_strategy, troas, tcpa)
        IS DISTINCT FROM lag((budget_amount, bidding_strategy, troas, tcpa)) OVER timeline
)
SELECT account_id, campaign_id, row_number() OVER versions AS version_number, date AS valid_from,
    lead(date) OVER versions AS valid_to, budget_amount, bidding_strategy, troas, tcpa,
    coalesce(lead(position) OVER versions, days + 1) - position AS days_seen
FROM openings
WINDOW versions AS (PARTITION BY account_id, campaign_id ORDER BY date)
