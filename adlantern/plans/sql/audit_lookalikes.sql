-- The lookalike audiences that each campaign served.
SELECT campaign.*, count(DISTINCT criterion_id) AS lookalike_count, count(criterion_id) > 0 AS passed
FROM (SELECT DISTINCT account_id, campaign_id FROM scoped_campaign_days) AS campaign
LEFT JOIN (FROM extract_audience_metrics SEMI JOIN scoped_lookalikes USING (criterion_id)) USING (campaign_id)
GROUP BY ALL
