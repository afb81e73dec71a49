-- The audience report: different sets of figures are added up per campaign, audience and day.
WITH figures AS (
    SELECT DISTINCT day.account_name, day.account_id, day.campaign_id, day.campaign_name,
        result.date, audience_name, audience_type, ocid,
        {impressions: impressions, clicks: clicks, cost: result.cost / 1e6, conversions: result.conversions,
            value: result.conversions_value, viewed: vt_conversions, roas: roas} AS figure
    FROM extract_audience_metrics AS result
    JOIN scoped_ads AS ad USING (ag_id)
    JOIN ad_accounts AS account ON account.account_id = ad.account_id AND ocid IS NOT NULL
    LEFT JOIN scoped_campaign_days AS day ON day.account_id = ad.account_id AND day.campaign_id = ad.campaign_id
)
SELECT * EXCLUDE figure,
    CAST(sum(figure.impressions) AS BIGINT) AS impressions, CAST(sum(figure.clicks) AS BIGINT) AS clicks,
    sum(figure.cost) AS cost, sum(figure.conversions) AS conversions, sum(figure.value) AS conversions_value,
    CAST(sum(figure.viewed) AS BIGINT) AS vt_conversions, sum(figure.roas) AS roas
FROM figures
GROUP BY ALL
