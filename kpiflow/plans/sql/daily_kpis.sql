-- Daily KPIs per market from 2024-10-01 to 2025-10-21, one row per date, market and metric.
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
           CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) AS deps,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr,
           CAST(coalesce(sum(total_ngr), 0) AS DOUBLE) AS ngr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds
    FROM tagged
    WHERE activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
    GROUP BY 1, 2
)
SELECT date, market, 'DEPs' AS metric, round_even(deps, 0) AS value FROM daily
UNION ALL SELECT date, market, 'STAKE', round_even(stake, 0) FROM daily
UNION ALL SELECT date, market, 'GGR', round_even(ggr, 0) FROM daily
UNION ALL SELECT date, market, 'NGR', round_even(ngr, 0) FROM daily
UNION ALL SELECT date, market, 'RMPs', rmps FROM daily
UNION ALL SELECT date, market, 'FTDs', ftds FROM daily
UNION ALL SELECT date, market, 'Margin',
    CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM daily
