-- The latest fetch of each campaign and day, with the bid targets in force.
SELECT *,
    coalesce([value FOR value IN
        [campaign_bid.mcv_troas, campaign_bid.troas, strategy_bid.mcv_troas, strategy_bid.troas]
        IF value > 0][1], 0) AS troas,
    coalesce([value FOR value IN
        [campaign_bid.mc_tcpa, campaign_bid.tcpa, strategy_bid.mc_tcpa, strategy_bid.tcpa]
        IF value > 0][1], 0) AS tcpa,
    coalesce(bidding_strategy_system_status = 'LIMITED_BY_BUDGET', false) AS limited
FROM campaign_days
QUALIFY row_number() OVER (PARTITION BY campaign_id, date ORDER BY fetched_at DESC) = 1
