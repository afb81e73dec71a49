-- All USD costs per click of a field type and month, from which the benchmarks pick percentiles.
SELECT field_type, CAST(date_trunc('month', date) AS DATE) AS month,
    list_sort(list(cost / 1e6 / rate / clicks)) AS costs
FROM scoped_asset_days JOIN account_rates USING (account_id)
WHERE clicks > 0
GROUP BY 1, 2
