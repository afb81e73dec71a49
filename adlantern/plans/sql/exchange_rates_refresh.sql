-- The newest usable answer's rates under codes of at most three characters.
SELECT 'USD' AS base_currency, upper(code) AS target_currency, rate,
    if(regexp_full_match(quoted_on, '\d{4}-\d\d-\d\d'), TRY_CAST(quoted_on AS DATE), NULL) AS date
FROM quoted_rates
WHERE is_newest AND length(code) <= 3
