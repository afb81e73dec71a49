-- Assets with under half the click rate of their peers.
WITH sums AS (
    SELECT account_id, campaign_id, field_type, asset_id, CAST(sum(impressions) AS BIGINT) AS impressions,
        CAST(sum(clicks) AS BIGINT) AS clicks, sum(cost) / 1e6 AS cost
    FROM scoped_asset_days WHERE impressions IS NOT NULL AND clicks IS NOT NULL GROUP BY ALL
)
SELECT own.*, own.clicks / own.impressions AS ctr, sum(peer.clicks) / sum(peer.impressions) AS peer_ctr
FROM sums AS own JOIN sums AS peer USING (account_id, campaign_id, field_type)
WHERE own.asset_id <> peer.asset_id AND own.impressions >= 1000
GROUP BY ALL
HAVING sum(peer.impressions) >= 1000 AND ctr < peer_ctr / 2
