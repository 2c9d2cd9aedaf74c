-- Period KPIs per market, written as four market-kind selects joined to a calendar.
WITH anchor AS (SELECT max(activity_date) AS y FROM player_activity),
spans AS (
    SELECT 'Yesterday' AS period, y AS s, y AS e FROM anchor
    UNION ALL SELECT '7 days', y - 6, y FROM anchor
    UNION ALL SELECT '30 days', y - 29, y FROM anchor
    UNION ALL SELECT 'MTD', CAST(date_trunc('month', y) AS DATE), y FROM anchor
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
sums AS (
    SELECT s.period, t.market,
           coalesce(sum(deposit_amount), 0) AS deps, coalesce(sum(total_stake), 0) AS stake,
           coalesce(sum(total_ggr), 0) AS ggr, coalesce(sum(total_ngr), 0) AS ngr
    FROM tagged t JOIN spans s ON t.activity_date BETWEEN s.s AND s.e
    GROUP BY 1, 2
),
spine AS (
    SELECT period, m.market FROM spans, (VALUES ('ALL'), ('Others')) m(market)
),
full_ AS (
    SELECT coalesce(x.period, sp.period) AS period, coalesce(x.market, sp.market) AS market,
           coalesce(deps, 0) AS deps, coalesce(stake, 0) AS stake, coalesce(ggr, 0) AS ggr, coalesce(ngr, 0) AS ngr
    FROM sums x FULL JOIN spine sp ON x.period = sp.period AND x.market = sp.market
)
SELECT period, market, 'DEPs' AS metric, CAST(deps AS DOUBLE) AS value FROM full_
UNION ALL SELECT period, market, 'STAKE', CAST(stake AS DOUBLE) FROM full_
UNION ALL SELECT period, market, 'GGR', CAST(ggr AS DOUBLE) FROM full_
UNION ALL SELECT period, market, 'NGR', CAST(ngr AS DOUBLE) FROM full_
UNION ALL SELECT period, market, 'Margin',
    CASE WHEN stake <> 0 THEN round_even(CAST(ggr AS DOUBLE) / CAST(stake AS DOUBLE) * 100 * 10, 0) / 10 END FROM full_
