-- Daily results of each asset in each ad.
SELECT date, impressions, conversions, conversions_value, clicks, ctr, cost, campaign_id, campaign_name,
    resource_name AS asset_type_inferred, account_id, account_name, asset_id, image_url
FROM scoped_asset_days
