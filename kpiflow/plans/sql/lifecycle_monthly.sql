-- Distinct first depositors, retained and reactivated players per month and market since 2025-01-01.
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
m AS (
    SELECT CAST(date_trunc('month', activity_date) AS DATE) AS date, market,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds,
           CAST(count(DISTINCT CASE WHEN retained = 1 THEN party_id END) AS DOUBLE) AS ret,
           CAST(count(DISTINCT CASE WHEN reactivated = 1 THEN party_id END) AS DOUBLE) AS react
    FROM tagged WHERE activity_date BETWEEN DATE '2025-01-01' AND DATE '2025-10-21'
    GROUP BY 1, 2
)
SELECT date, market, 'FTDs' AS metric, ftds AS value FROM m
UNION ALL SELECT date, market, 'RETAINED', ret FROM m
UNION ALL SELECT date, market, 'REACTIVATED', react FROM m
