-- Trailing figures, from pairing each day with the days of its span.
SELECT account_id, campaign_id, day.date,
    count(*) FILTER (day.date - past.date < 7) AS days_7, count(*) AS days_28,
    coalesce(sum(past.cost) FILTER (day.date - past.date < 7), 0) / 1e6 AS cost_7,
    coalesce(sum(past.cost), 0) / 1e6 AS cost_28,
    cost_7 / nullif(sum(past.conversions) FILTER (day.date - past.date < 7), 0) AS cpa_7,
    cost_28 / nullif(sum(past.conversions), 0) AS cpa_28,
    coalesce(sum(past.conversions_value) FILTER (day.date - past.date < 7), 0) / nullif(cost_7, 0) AS roas_7,
    coalesce(sum(past.conversions_value), 0) / nullif(cost_28, 0) AS roas_28
FROM current_campaign_days AS day JOIN current_campaign_days AS past USING (account_id, campaign_id)
WHERE day.date - past.date BETWEEN 0 AND 27
GROUP BY 1, 2, 3
