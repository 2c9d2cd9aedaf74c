-- Latest month's lifecycle counts against one and three calendar months earlier.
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
lm AS (
    SELECT CAST(date_trunc('month', activity_date) AS DATE) AS date, market, u.metric,
           CAST(count(DISTINCT CASE WHEN u.flag = 1 THEN party_id END) AS DOUBLE) AS value
    FROM (
        SELECT market, activity_date, party_id, 'FTDs' AS metric, ftd AS flag FROM tagged
        UNION ALL SELECT market, activity_date, party_id, 'RETAINED', retained FROM tagged
        UNION ALL SELECT market, activity_date, party_id, 'REACTIVATED', reactivated FROM tagged
    ) u
    WHERE activity_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-21'
    GROUP BY 1, 2, 3
),
g AS (
    SELECT p.period, l.market, l.metric,
           sum(CASE WHEN l.date = DATE '2025-10-01' THEN value END) AS value,
           sum(CASE WHEN l.date = p.prev THEN value END) AS previous
    FROM lm l JOIN (VALUES ('MoM', DATE '2025-09-01'), ('3MoM', DATE '2025-07-01')) p(period, prev)
      ON l.date = DATE '2025-10-01' OR l.date = p.prev
    GROUP BY 1, 2, 3
)
SELECT period, market, metric, value, previous, value - previous AS diff_absolute,
       CASE WHEN previous <> 0 THEN round_even((value - previous) / previous * 100 * 100, 0) / 100 END AS diff_percentage FROM g
