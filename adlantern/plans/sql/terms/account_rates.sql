-- The newest units per USD of each account's currency, where that is known and not 0.
SELECT account_id, rate
FROM ad_accounts JOIN quoted_rates ON currency_code = upper(code)
WHERE is_newest AND rate <> 0
