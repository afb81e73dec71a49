-- Every column of the eighteen named tables, after one daily run and one pair of insights.
WITH two_insights AS (
    SELECT 'a' AS source_table, 'b' AS insights, 'c' AS headline, DATE '2024-07-01' AS date FROM range(2)
), named(name, row_type, records) AS (
    SELECT 'ads.campaign_settings', typeof(first(t)), list(to_json(t)) FROM extract_campaign_settings AS t
    UNION ALL
    SELECT 'ads.ads', typeof(first(t)), list(to_json(t)) FROM extract_ads AS t
    UNION ALL
    SELECT 'ads.lookalike_criteria', typeof(first(t)), list(to_json(t)) FROM extract_lookalike_criteria AS t
    UNION ALL
    SELECT 'ads.asset_metrics', typeof(first(t)), list(to_json(t)) FROM extract_asset_metrics AS t
    UNION ALL
    SELECT 'ads.video_assets', typeof(first(t)), list(to_json(t)) FROM extract_video_assets AS t
    UNION ALL
    SELECT 'ads.audience_metrics', typeof(first(t)), list(to_json(t)) FROM extract_audience_metrics AS t
    UNION ALL
    SELECT 'ads.conversion_actions', typeof(first(t)), list(to_json(t)) FROM extract_conversion_actions AS t
    UNION ALL
    SELECT 'ads.dda_actions', typeof(first(t)), list(to_json(t)) FROM extract_dda_actions AS t
    UNION ALL
    SELECT 'ads.change_events', typeof(first(t)), list(to_json(t)) FROM extract_change_events AS t
    UNION ALL
    SELECT 'ads.customers', typeof(first(t)), list(to_json(t)) FROM extract_customers AS t
    UNION ALL
    SELECT 'ads_reference_data.exchange_rates', typeof(first(t)), list(to_json(t)) FROM exchange_rates_refresh AS t
    UNION ALL
    SELECT 'ads_bq.campaign_data', typeof(first(t)), list(to_json(t)) FROM campaign_data AS t
    UNION ALL
    SELECT 'ads_bq.video_aspect_ratio', typeof(first(t)), list(to_json(t)) FROM video_aspect_ratio AS t
    UNION ALL
    SELECT 'ads_bq.campaigns_assets_count', typeof(first(t)), list(to_json(t)) FROM enrich_video_counts AS t
    UNION ALL
    SELECT 'ads_bq.account_conversion_action', typeof(first(t)), list(to_json(t)) FROM account_conversion_action AS t
    UNION ALL
    SELECT 'ads_bq.audience_performance', typeof(first(t)), list(to_json(t)) FROM audience_performance AS t
    UNION ALL
    SELECT 'ads_bq.assets_performance', typeof(first(t)), list(to_json(t)) FROM enrich_asset_labels AS t
    UNION ALL
    SELECT 'ads_bq.insights', typeof(first(t)), list(to_json(t)) FROM two_insights AS t
), declared AS (
    SELECT name, unnest(string_split(replace(replace(lower(row_type[8:-2]), '"', ''), 'varchar', 'string'), ', '))
        AS field
    FROM named
), typed AS (
    SELECT name, split_part(field, ' ', 1) AS column_name,
        regexp_replace(field, '^\w+ ', '')
            .regexp_replace('struct\((\w+) (\w+)\)', 'struct<\1:\2>')
            .regexp_replace('(.*)\[\]', 'array<\1>')
            .replace('timestamp', 'timestamp_ntz') AS data_type
    FROM declared
), cells AS (
    SELECT typed.*, record, record ->> column_name AS cell
    FROM typed LEFT JOIN (SELECT name, unnest(records) AS record FROM named) USING (name)
)
SELECT split_part(name, '.', 1) AS schema_name, split_part(name, '.', 2) AS table_name, column_name, data_type,
    count(record) AS row_count, count(record) - count(cell) AS null_count,
    sum(TRY_CAST(cell AS DOUBLE)) FILTER (data_type IN ('bigint', 'double')) AS total
FROM cells
GROUP BY ALL
