-- The targets on each campaign's latest day.
SELECT account_id, campaign_id, troas, tcpa
FROM scoped_campaign_days
QUALIFY date = max(date) OVER (PARTITION BY account_id, campaign_id)
