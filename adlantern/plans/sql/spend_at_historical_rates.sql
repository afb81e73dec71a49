-- Monthly spend at each day's known rate and at the newest.
WITH rated AS (
    SELECT account_id, date, cost, currency_code, (
        SELECT arg_max(rate, quote.fetched_at) FROM quoted_rates AS quote
        WHERE upper(code) = currency_code AND rate > 0 AND CAST(quote.fetched_at AS DATE) <= day.date
    ) AS known_rate
    FROM current_campaign_days AS day LEFT JOIN ad_accounts USING (account_id)
    WHERE cost IS NOT NULL
)
SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month, currency_code,
    sum(cost) / 1e6 AS cost_local, sum(cost / 1e6 / known_rate) AS cost_usd_historical,
    count(*) - count(known_rate) AS unrated_rows, sum(cost / 1e6 / rate) AS cost_usd_latest
FROM rated LEFT JOIN account_rates USING (account_id)
GROUP BY ALL
