-- The size of every table that the daily run publishes.
WITH sizes(table_name, layer, row_count, account_count) AS (
    SELECT 'discover_accounts', 'raw', count(*), count(DISTINCT account_id) FROM discover_accounts
    UNION ALL
    SELECT 'extract_campaign_settings', 'raw', count(*), count(DISTINCT account_id) FROM extract_campaign_settings
    UNION ALL
    SELECT 'extract_ads', 'raw', count(*), count(DISTINCT account_id) FROM extract_ads
    UNION ALL
    SELECT 'extract_lookalike_criteria', 'raw', count(*), 0 FROM extract_lookalike_criteria
    UNION ALL
    SELECT 'extract_asset_metrics', 'raw', count(*), count(DISTINCT account_id) FROM extract_asset_metrics
    UNION ALL
    SELECT 'extract_video_assets', 'raw', count(*), count(DISTINCT account_id) FROM extract_video_assets
    UNION ALL
    SELECT 'extract_audience_metrics', 'raw', count(*), count(DISTINCT account_id) FROM extract_audience_metrics
    UNION ALL
    SELECT 'extract_conversion_actions', 'raw', count(*), count(DISTINCT account_id) FROM extract_conversion_actions
    UNION ALL
    SELECT 'extract_dda_actions', 'raw', count(*), count(DISTINCT account_id) FROM extract_dda_actions
    UNION ALL
    SELECT 'extract_change_events', 'raw', count(*), count(DISTINCT account_id) FROM extract_change_events
    UNION ALL
    SELECT 'extract_customers', 'raw', count(*), count(DISTINCT account_id) FROM extract_customers
    UNION ALL
    SELECT 'exchange_rates_refresh', 'lookup', count(*), 0 FROM exchange_rates_refresh
    UNION ALL
    SELECT 'campaign_data', 'reports', count(*), count(DISTINCT account_id) FROM campaign_data
    UNION ALL
    SELECT 'video_aspect_ratio', 'reports', count(*), count(DISTINCT account_id) FROM video_aspect_ratio
    UNION ALL
    SELECT 'campaigns_assets_count', 'reports', count(*), count(DISTINCT account_id) FROM enrich_video_counts
    UNION ALL
    SELECT 'account_conversion_action', 'reports', count(*), count(DISTINCT account_id) FROM account_conversion_action
    UNION ALL
    SELECT 'audience_performance', 'reports', count(*), count(DISTINCT account_id) FROM audience_performance
    UNION ALL
    SELECT 'assets_performance', 'reports', count(*), count(DISTINCT account_id) FROM enrich_asset_labels
)
SELECT * FROM sizes
