-- Daily campaign settings and results, flattened.
SELECT date, account_id, account_name, campaign_id, campaign_name,
    shopping.disable_product_feed AS shopping_disable_product_feed, shopping.merchant_id AS shopping_merchant_id,
    bidding_strategy, budget_amount,
    strategy_bid.mcv_troas AS bidding_strategy_mcv_troas, strategy_bid.troas AS bidding_strategy_troas,
    campaign_bid.mcv_troas AS campaign_mcv_troas, campaign_bid.troas AS campaign_troas,
    strategy_bid.mc_tcpa AS bidding_strategy_mc_tcpa, strategy_bid.tcpa AS bidding_strategy_tcpa,
    campaign_bid.mc_tcpa AS campaign_mc_tcpa, campaign_bid.tcpa AS campaign_tcpa,
    cost, conversions, conversions_value, all_conversions_value, bidding_strategy_system_status
FROM scoped_campaign_days
