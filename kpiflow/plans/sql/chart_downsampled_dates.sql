-- Weekly KPI series thinned to at most sixty dates per market and metric.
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
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr_raw,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake_raw
    FROM tagged
    WHERE activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
    GROUP BY 1, 2
),
weekly AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS date, market,
           sum(deps) AS deps, sum(stake) AS stake, sum(ggr) AS ggr, sum(ngr) AS ngr, sum(rmps) AS rmps, sum(ftds) AS ftds
    FROM daily GROUP BY 1, 2
),
wl AS (
    SELECT date, market, 'DEPs' AS metric, deps AS value FROM weekly
    UNION ALL SELECT date, market, 'STAKE', stake FROM weekly
    UNION ALL SELECT date, market, 'GGR', ggr FROM weekly
    UNION ALL SELECT date, market, 'NGR', ngr FROM weekly
    UNION ALL SELECT date, market, 'RMPs', rmps FROM weekly
    UNION ALL SELECT date, market, 'FTDs', ftds FROM weekly
    UNION ALL SELECT date, market, 'Margin', CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM weekly
),
r AS (
    SELECT *, dense_rank() OVER (PARTITION BY market, metric ORDER BY date) - 1 AS i,
           count(DISTINCT date) OVER (PARTITION BY market, metric) AS n
    FROM wl
)
SELECT date, market, metric, value FROM r WHERE n <= 60 OR i % CAST(ceil(n / 60.0) AS BIGINT) = 0
