-- The campaign-days whose budget risk is predicted, with what happened a week later.
SELECT day.account_id, campaign_id, day.date, later.limited AS limited_next_week
FROM current_campaign_days AS day JOIN current_campaign_days AS later USING (campaign_id)
WHERE later.date = day.date + 7 AND day.date BETWEEN '2024-06-17' AND '2024-06-23'
