-- Each account's best covered campaign, and the best of all.
SELECT account_id, campaign_id, campaign_name, checks_passed, asset_count, place = 1 AS best_overall
FROM (
    SELECT *, row_number() OVER (
        ORDER BY checks_passed DESC, asset_count DESC, campaign_id, account_id, campaign_name NULLS LAST
    ) AS place
    FROM audit_creative_coverage
)
QUALIFY place = min(place) OVER (PARTITION BY account_id)
