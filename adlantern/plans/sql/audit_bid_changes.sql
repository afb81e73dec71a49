-- Large target moves during the learning period.
WITH targets AS (
    SELECT account_id, campaign_id, date, conversions,
        unnest(['troas', 'tcpa']) AS target_kind, unnest([troas, tcpa / 1e6]) AS new_target
    FROM current_campaign_days WHERE channel_type = 'DEMAND_GEN'
)
SELECT account_id, campaign_id, date, target_kind,
    lag(new_target) OVER timeline AS previous_target, new_target,
    abs(new_target - previous_target) / nullif(previous_target, 0) AS relative_change,
    coalesce(sum(conversions) OVER (timeline ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        AS prior_conversions
FROM targets
WINDOW timeline AS (PARTITION BY account_id, campaign_id, target_kind ORDER BY date)
QUALIFY round(relative_change, 9) > 0.15 AND round(prior_conversions, 6) < 50
