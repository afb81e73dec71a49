-- Latest targets against what was achieved.
WITH results AS (
    SELECT account_id, campaign_id, arg_max(tcpa, date) / 1e6 AS tcpa, arg_max(troas, date) AS troas,
        coalesce(sum(cost), 0) / 1e6 AS cost, sum(conversions) AS won, coalesce(sum(conversions_value), 0) AS earned
    FROM scoped_campaign_days GROUP BY ALL
)
SELECT account_id, campaign_id, 'tcpa' AS target_kind, tcpa AS target, cost, cost / nullif(won, 0) AS actual,
    round(actual, 6) <= round(tcpa, 6) AS on_target
FROM results WHERE tcpa > 0
UNION ALL
SELECT account_id, campaign_id, 'troas', troas, cost, earned / nullif(cost, 0) AS actual,
    round(actual, 6) >= round(troas, 6)
FROM results WHERE troas > 0
