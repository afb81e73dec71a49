-- The observations of the practice regression: one per live campaign with spend and conversions.
SELECT account_id, campaign_id,
    campaign_id IN (SELECT campaign_id FROM scoped_lookalikes) AS lookalike,
    count(shopping.merchant_id) FILTER (NOT shopping.disable_product_feed) > 0 AS product_feed,
    campaign_id IN (
        SELECT campaign_id FROM scoped_ads GROUP BY 1 HAVING count(multi_asset_ad) > 0 AND count(video_ad) > 0
    ) AS image_and_video,
    (round(max(budget_amount / 1e6 / rate), 6) >= 100) IS TRUE AS budget_floor,
    ln(sum(cost) / 1e6 / rate / sum(conversions)) AS log_cpa
FROM scoped_campaign_days JOIN account_rates USING (account_id)
WHERE campaign_status = 'ENABLED'
GROUP BY account_id, campaign_id, rate
HAVING sum(cost) / rate > 0 AND sum(conversions) > 0
