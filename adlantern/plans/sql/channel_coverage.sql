-- The most restrictive channel setting among each campaign's ads.
SELECT campaign_id,
    ['Customised Coverage', 'Owned Channels', 'All Channels'][min(list_position([
        channel_controls.channel_config = 'SELECTED_CHANNELS',
        channel_controls.channel_strategy = 'ALL_OWNED_AND_OPERATED_CHANNELS',
        true
    ], true))] AS selected_channels
FROM scoped_ads
GROUP BY campaign_id
