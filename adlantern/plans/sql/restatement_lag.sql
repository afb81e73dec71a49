-- What each campaign-day showed at every lag, by channel.
WITH seen AS (
    SELECT campaign_id, date, lag_days, arg_max_null(channel_type, fetched_at) AS channel_type,
        max(fetched_at) AS final_fetch, arg_max_null(conversions, fetched_at) AS final,
        max(fetched_at) FILTER (CAST(fetched_at AS DATE) - date <= lag_days) AS shown_fetch,
        arg_max_null(conversions, fetched_at) FILTER (CAST(fetched_at AS DATE) - date <= lag_days) AS shown
    FROM campaign_days, range(1, 31) AS lags(lag_days)
    WHERE date <= '2024-05-31'
    GROUP BY 1, 2, 3
)
SELECT channel_type, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS total_keys,
    count(shown_fetch) AS arrived_keys, count(*) FILTER (shown_fetch = final_fetch) AS settled_keys,
    coalesce(sum(shown), 0) AS known_conversions, coalesce(sum(final), 0) AS final_conversions,
    known_conversions / nullif(final_conversions, 0) AS completeness
FROM seen
GROUP BY 1, 2
