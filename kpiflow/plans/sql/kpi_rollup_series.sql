-- Weekly, monthly and month-to-date sums of the rounded daily KPIs per market; Margin from the sums.
WITH pl AS (SELECT party_id, upper(trim(country)) AS cc, brand_id FROM players),
tagged AS (
    SELECT 'ALL' AS market, a.* FROM player_activity a
    UNION ALL
    SELECT CASE WHEN p.cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN p.cc ELSE 'Others' END, a.*
    FROM player_activity a JOIN pl p ON a.party_id = p.party_id WHERE p.cc IS NOT NULL
    UNION ALL
    SELECT 'GCC', a.* FROM player_activity a JOIN pl p ON a.party_id = p.party_id
    WHERE p.brand_id = 1 AND p.cc IS NOT NULL AND p.cc <> 'EG'
    UNION ALL
    SELECT 'BET', a.* FROM player_activity a JOIN pl p ON a.party_id = p.party_id WHERE p.brand_id = 6
),
daily AS (
    SELECT activity_date AS date, market,
           round_even(CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE), 0) AS deps,
           round_even(CAST(coalesce(sum(total_stake), 0) AS DOUBLE), 0) AS stake,
           round_even(CAST(coalesce(sum(total_ggr), 0) AS DOUBLE), 0) AS ggr,
           round_even(CAST(coalesce(sum(total_ngr), 0) AS DOUBLE), 0) AS ngr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds
    FROM tagged
    WHERE activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
    GROUP BY 1, 2
),
bucketed AS (
    SELECT 'week' AS grain, CAST(date_trunc('week', date) AS DATE) AS bucket, * FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), * FROM daily
    UNION ALL SELECT 'mtd', CAST(date_trunc('month', date) AS DATE), * FROM daily WHERE day(date) <= 21
),
sums AS (
    SELECT grain, bucket AS date, market, sum(deps) AS deps, sum(stake) AS stake, sum(ggr) AS ggr,
           sum(ngr) AS ngr, sum(rmps) AS rmps, sum(ftds) AS ftds
    FROM bucketed GROUP BY 1, 2, 3
)
SELECT grain, date, market, 'DEPs' AS metric, deps AS value FROM sums
UNION ALL SELECT grain, date, market, 'STAKE', stake FROM sums
UNION ALL SELECT grain, date, market, 'GGR', ggr FROM sums
UNION ALL SELECT grain, date, market, 'NGR', ngr FROM sums
UNION ALL SELECT grain, date, market, 'RMPs', rmps FROM sums
UNION ALL SELECT grain, date, market, 'FTDs', ftds FROM sums
UNION ALL SELECT grain, date, market, 'Margin',
    CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM sums
