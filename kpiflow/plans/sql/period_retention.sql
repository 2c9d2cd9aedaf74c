-- Distinct RMPs / FTDs per period and market and Retention against the previous span.
WITH anchor AS (SELECT max(activity_date) AS y FROM player_activity),
spans AS (
    SELECT 'Yesterday' AS period, y AS s, y AS e, y - 1 AS ps, y - 1 AS pe FROM anchor
    UNION ALL SELECT '7 days', y - 6, y, y - 13, y - 7 FROM anchor
    UNION ALL SELECT '30 days', y - 29, y, y - 59, y - 30 FROM anchor
    UNION ALL SELECT 'MTD', CAST(date_trunc('month', y) AS DATE), y,
        CAST(date_trunc('month', y) - INTERVAL 1 MONTH AS DATE),
        least(CAST(date_trunc('month', y) - INTERVAL 1 MONTH AS DATE) + CAST(day(y) - 1 AS INTEGER),
              CAST(date_trunc('month', y) - INTERVAL 1 DAY AS DATE)) FROM anchor
),
rows_ AS (
    SELECT a.*, upper(trim(p.country)) AS cc, p.brand_id
    FROM player_activity a LEFT JOIN players p USING (party_id)
),
tagged AS (
    SELECT 'ALL' AS market, * FROM rows_
    UNION ALL
    SELECT CASE WHEN cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN cc ELSE 'Others' END, *
    FROM rows_ WHERE cc IS NOT NULL
    UNION ALL
    SELECT 'GCC', * FROM rows_ WHERE brand_id = 1 AND cc IS NOT NULL AND cc <> 'EG'
    UNION ALL
    SELECT 'BET', * FROM rows_ WHERE brand_id = 6
),
cur AS (
    SELECT s.period, t.market,
           count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS rmps,
           count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS ftds
    FROM tagged t JOIN spans s ON t.activity_date BETWEEN s.s AND s.e
    GROUP BY 1, 2
),
prev AS (
    SELECT s.period, t.market, count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS prmps
    FROM tagged t JOIN spans s ON t.activity_date BETWEEN s.ps AND s.pe
    GROUP BY 1, 2
),
spine AS (SELECT period, m.market FROM spans, (VALUES ('ALL'), ('Others')) m(market)),
full_ AS (
    SELECT coalesce(c.period, sp.period) AS period, coalesce(c.market, sp.market) AS market,
           coalesce(c.rmps, 0) AS rmps, coalesce(c.ftds, 0) AS ftds
    FROM cur c FULL JOIN spine sp ON c.period = sp.period AND c.market = sp.market
),
r AS (
    SELECT f.*, coalesce(p.prmps, 0) AS prmps FROM full_ f LEFT JOIN prev p ON f.period = p.period AND f.market = p.market
)
SELECT period, market, 'RMPs' AS metric, CAST(rmps AS DOUBLE) AS value FROM r
UNION ALL SELECT period, market, 'FTDs', CAST(ftds AS DOUBLE) FROM r
UNION ALL SELECT period, market, 'Retention',
    CASE WHEN prmps = 0 THEN 0.0 ELSE round(CAST(rmps - ftds AS DOUBLE) / prmps * 100, 2) END FROM r
