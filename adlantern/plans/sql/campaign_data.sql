-- The bid and budget report, with every attribute looked up row by row.
SELECT date, account_id, day.account_name, campaign_id, campaign_name, bidding_strategy,
    shopping.disable_product_feed AS shopping_disable_product_feed,
    shopping.merchant_id AS shopping_merchant_id,
    budget_amount / 1e6 / rate AS budget_amount,
    first(troas) OVER newest_first AS troas,
    first(tcpa) OVER newest_first / 1e6 AS tcpa,
    cost / 1e6 / rate AS cost,
    conversions, ocid,
    nullif((
        SELECT count(*) FROM extract_change_events AS edit
        WHERE edit.account_id = day.account_id AND edit.campaign_id = day.campaign_id
            AND CAST(edit.date AS DATE) = day.date
    ), 0) AS change_count_by_date,
    selected_channels,
    if(campaign_id IN (
        SELECT campaign_id FROM extract_audience_metrics SEMI JOIN scoped_lookalikes USING (criterion_id)
    ), 'YES', 'NO') AS has_lookalike_audience,
    if(limited, 'YES', 'NO') AS is_limited_by_budget
FROM scoped_campaign_days AS day
LEFT JOIN ad_accounts USING (account_id)
LEFT JOIN account_rates USING (account_id)
LEFT JOIN channel_coverage USING (campaign_id)
WINDOW newest_first AS (PARTITION BY account_id, campaign_id ORDER BY date DESC)
