-- The audience report with masked names; rows without an account name stay as they are.
SELECT * REPLACE (
    account_name[:2] || 'xxxxx' || right(account_name, 1) AS account_name,
    audience_name[:2] || 'xxxxx' || right(audience_name, 1) AS audience_name,
    campaign_name[:2] || 'yyyyyyyyyyy' || right(campaign_name, 1) AS campaign_name
)
FROM audience_performance WHERE account_name IS NOT NULL
UNION ALL
SELECT * FROM audience_performance WHERE account_name IS NULL
