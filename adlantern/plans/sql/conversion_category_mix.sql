-- Weekly conversions by category.
WITH weekly AS (
    SELECT account_id, CAST(date_trunc('week', date) AS DATE) AS week, conversion_action_category AS category,
        action_id, coalesce(all_conversions, 0) AS won,
        sum(coalesce(all_conversions, 0)) OVER (PARTITION BY account_id, week, category) AS category_total
    FROM scoped_conversion_days
)
SELECT account_id, week,
    sum(if(category = 'PURCHASE', won, 0)) AS purchases, sum(if(category = 'SIGNUP', won, 0)) AS signups,
    sum(if(category = 'SUBMIT_LEAD_FORM', won, 0)) AS leads, sum(if(category = 'ADD_TO_CART', won, 0)) AS add_to_carts,
    sum(if(category = 'PAGE_VIEW', won, 0)) AS page_views,
    sum(if(category IN ('PURCHASE', 'SIGNUP', 'SUBMIT_LEAD_FORM', 'ADD_TO_CART', 'PAGE_VIEW'), 0, won))
        AS other_conversions,
    sum(won) AS total, count(DISTINCT action_id) AS actions,
    first(category ORDER BY round(category_total, 6) DESC, category) AS top_category
FROM weekly
GROUP BY ALL
