-- Zero-filled date by child-market values behind each market's stacked chart.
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
dl AS (
    SELECT date, market, 'DEPs' AS metric, deps AS value FROM daily
    UNION ALL SELECT date, market, 'STAKE', stake FROM daily
    UNION ALL SELECT date, market, 'GGR', ggr FROM daily
    UNION ALL SELECT date, market, 'NGR', ngr FROM daily
    UNION ALL SELECT date, market, 'RMPs', rmps FROM daily
    UNION ALL SELECT date, market, 'FTDs', ftds FROM daily
    UNION ALL SELECT date, market, 'Margin', CASE WHEN stake_raw <> 0 THEN round_even(ggr_raw / stake_raw * 100 * 10, 0) / 10 END FROM daily
),
b AS (
    SELECT 'week' AS grain, CAST(date_trunc('week', date) AS DATE) AS bucket, * FROM daily
    UNION ALL SELECT 'month', CAST(date_trunc('month', date) AS DATE), * FROM daily
    UNION ALL SELECT 'mtd', CAST(date_trunc('month', date) AS DATE), * FROM daily WHERE day(date) <= 21
),
roll AS (
    SELECT grain, bucket AS date, market, sum(deps) AS deps, sum(stake) AS stake, sum(ggr) AS ggr,
           sum(ngr) AS ngr, sum(rmps) AS rmps, sum(ftds) AS ftds
    FROM b GROUP BY 1, 2, 3
),
series AS (
    SELECT 'day' AS grain, date, market, metric, value FROM dl
    UNION ALL SELECT grain, date, market, 'DEPs', deps FROM roll
    UNION ALL SELECT grain, date, market, 'STAKE', stake FROM roll
    UNION ALL SELECT grain, date, market, 'GGR', ggr FROM roll
    UNION ALL SELECT grain, date, market, 'NGR', ngr FROM roll
    UNION ALL SELECT grain, date, market, 'RMPs', rmps FROM roll
    UNION ALL SELECT grain, date, market, 'FTDs', ftds FROM roll
    UNION ALL SELECT grain, date, market, 'Margin', CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM roll
),
present AS (SELECT DISTINCT grain, market FROM series),
fixed(parent_market, child_market) AS (
    VALUES ('GCC', 'AE'), ('GCC', 'QA'), ('GCC', 'SA'), ('GCC', 'JO'), ('GCC', 'BH'), ('GCC', 'KW'), ('BET', 'NZ')
),
children AS (
    SELECT p.grain, p.market AS parent_market, f.child_market FROM present p JOIN fixed f ON f.parent_market = p.market
    UNION ALL
    SELECT p.grain, 'ALL', c.market FROM present p JOIN present c ON c.grain = p.grain
    WHERE p.market = 'ALL' AND c.market NOT IN ('ALL', 'GCC', 'BET')
    UNION ALL
    SELECT grain, market, market FROM present WHERE market NOT IN ('ALL', 'GCC', 'BET')
),
dates AS (
    SELECT grain, metric, date,
           row_number() OVER (PARTITION BY grain, metric ORDER BY date DESC) AS d,
           row_number() OVER (PARTITION BY grain, metric ORDER BY date) - 1 AS i,
           count(*) OVER (PARTITION BY grain, metric) AS n
    FROM (SELECT DISTINCT grain, metric, date FROM series)
),
kept AS (
    SELECT grain, metric, date FROM dates
    WHERE (grain = 'day' AND d <= 60)
       OR (grain = 'week' AND (n <= 60 OR i % CAST(ceil(n / 60.0) AS BIGINT) = 0))
       OR grain NOT IN ('day', 'week')
)
SELECT c.grain, c.parent_market, k.metric, k.date, c.child_market, coalesce(s.value, 0.0) AS value
FROM children c
JOIN kept k ON k.grain = c.grain
LEFT JOIN series s ON s.grain = c.grain AND s.metric = k.metric AND s.date = k.date AND s.market = c.child_market
