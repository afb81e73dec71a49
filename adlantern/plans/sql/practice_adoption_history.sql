-- The three budget audits, run again for every Monday on the rows fetched by then.
WITH mondays AS (
    SELECT DATE '2024-03-11' + 7 * CAST(range AS INTEGER) AS run_date FROM range(17)
), known_days AS (
    SELECT *,
        coalesce([value FOR value IN
            [campaign_bid.mcv_troas, campaign_bid.troas, strategy_bid.mcv_troas, strategy_bid.troas]
            IF value > 0][1], 0) AS troas,
        coalesce([value FOR value IN
            [campaign_bid.mc_tcpa, campaign_bid.tcpa, strategy_bid.mc_tcpa, strategy_bid.tcpa]
            IF value > 0][1], 0) / 1e6 AS tcpa
    FROM campaign_days JOIN mondays ON CAST(fetched_at AS DATE) <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, campaign_id, date ORDER BY fetched_at DESC) = 1
), active AS (
    SELECT DISTINCT run_date, account_id FROM known_days
    WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED'
), hasty AS (
    SELECT DISTINCT run_date, account_id, campaign_id, true AS moved
    FROM known_days WHERE channel_type = 'DEMAND_GEN'
    WINDOW days AS (PARTITION BY run_date, account_id, campaign_id ORDER BY date)
    QUALIFY round(greatest(
            abs(troas - lag(troas) OVER days) / nullif(lag(troas) OVER days, 0),
            abs(tcpa - lag(tcpa) OVER days) / nullif(lag(tcpa) OVER days, 0)
        ), 9) > 0.15
        AND round(coalesce(sum(conversions) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 6) < 50
), known_rates AS (
    SELECT run_date, upper(code) AS currency_code, nullif(rate, 0) AS rate
    FROM (
        SELECT run_date, max(fetched_at) AS fetched_at
        FROM usable_rate_answers JOIN mondays ON CAST(fetched_at AS DATE) <= run_date GROUP BY ALL
    ) JOIN quoted_rates USING (fetched_at)
), known_audiences AS (
    SELECT * FROM audience_days JOIN mondays ON CAST(fetched_at AS DATE) <= run_date
    QUALIFY row_number() OVER (PARTITION BY run_date, ag_id, criterion_id, date ORDER BY fetched_at DESC) = 1
), serving AS (
    SELECT DISTINCT run_date, campaign_id, true AS served
    FROM known_audiences
    SEMI JOIN active USING (run_date, account_id)
    SEMI JOIN (
        SELECT run_date, criterion_id FROM ad_group_criteria JOIN active USING (account_id)
        WHERE criterion_type = 'USER_LIST' AND user_list_type = 'LOOKALIKE' AND criterion_status = 'ENABLED'
    ) USING (run_date, criterion_id)
    WHERE channel_type = 'DEMAND_GEN' AND campaign_status = 'ENABLED' AND run_date - date BETWEEN 1 AND 90
), latest AS (
    SELECT * FROM known_days SEMI JOIN active USING (run_date, account_id)
    WHERE channel_type = 'DEMAND_GEN' AND run_date - date BETWEEN 1 AND 90
    QUALIFY date = max(date) OVER (PARTITION BY run_date, account_id, campaign_id)
), checked AS (
    SELECT run_date, account_id, campaign_id, moved IS NULL AS steady, served IS NOT NULL AS lookalike,
        coalesce(round(budget_amount / 1e6 / rate, 6) >= 100, false) AS funded,
        steady AND funded AND lookalike AS complies
    FROM latest
    LEFT JOIN ad_accounts USING (account_id)
    LEFT JOIN known_rates USING (run_date, currency_code)
    LEFT JOIN hasty USING (run_date, account_id, campaign_id)
    LEFT JOIN serving USING (run_date, campaign_id)
)
SELECT run_date, account_id, count(*) AS campaigns, count(*) FILTER (steady) AS steady_bids,
    count(*) FILTER (funded) AS budget_passed, count(*) FILTER (lookalike) AS lookalike_passed,
    count(*) FILTER (complies) AS compliant, count(*) FILTER (complies AND NOT complied) AS gained,
    count(*) FILTER (complied AND NOT complies) AS lost
FROM checked
LEFT JOIN (SELECT run_date + 7 AS run_date, account_id, campaign_id, complies AS complied FROM checked)
    USING (run_date, account_id, campaign_id)
GROUP BY ALL
