-- Period KPIs from the activity rows loaded by 2025-10-22 06:00 only.
WITH known AS (SELECT * FROM player_activity WHERE loaded_at <= TIMESTAMP '2025-10-22 06:00:00'),
pl AS (SELECT party_id, upper(trim(country)) AS cc, brand_id FROM players),
tagged AS (
    SELECT 'ALL' AS market, a.* FROM known a
    UNION ALL
    SELECT CASE WHEN p.cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN p.cc ELSE 'Others' END, a.*
    FROM known a JOIN pl p ON a.party_id = p.party_id WHERE p.cc IS NOT NULL
    UNION ALL
    SELECT 'GCC', a.* FROM known a JOIN pl p ON a.party_id = p.party_id
    WHERE p.brand_id = 1 AND p.cc IS NOT NULL AND p.cc <> 'EG'
    UNION ALL
    SELECT 'BET', a.* FROM known a JOIN pl p ON a.party_id = p.party_id WHERE p.brand_id = 6
),
spans(period, side, s, e) AS (
    VALUES ('Yesterday', 'cur', DATE '2025-10-21', DATE '2025-10-21'),
           ('Yesterday', 'prev', DATE '2025-10-20', DATE '2025-10-20'),
           ('Yesterday', 'before', DATE '2025-10-19', DATE '2025-10-19'),
           ('7 days', 'cur', DATE '2025-10-15', DATE '2025-10-21'),
           ('7 days', 'prev', DATE '2025-10-08', DATE '2025-10-14'),
           ('7 days', 'before', DATE '2025-10-01', DATE '2025-10-07'),
           ('30 days', 'cur', DATE '2025-09-22', DATE '2025-10-21'),
           ('30 days', 'prev', DATE '2025-08-23', DATE '2025-09-21'),
           ('30 days', 'before', DATE '2025-07-24', DATE '2025-08-22'),
           ('MTD', 'cur', DATE '2025-10-01', DATE '2025-10-21'),
           ('MTD', 'prev', DATE '2025-09-01', DATE '2025-09-21'),
           ('MTD', 'before', DATE '2025-08-01', DATE '2025-08-21')
),
per AS (
    SELECT s.period, s.side, t.market,
           CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) AS deps,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr,
           CAST(coalesce(sum(total_ngr), 0) AS DOUBLE) AS ngr,
           count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS rmps,
           count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS ftds
    FROM tagged t JOIN spans s ON t.activity_date BETWEEN s.s AND s.e
    WHERE s.side IN ('cur', 'prev')
    GROUP BY 1, 2, 3
),
spine AS (
    SELECT DISTINCT period, m.market FROM spans, (VALUES ('ALL'), ('Others')) m(market)
),
cur AS (
    SELECT coalesce(c.period, sp.period) AS period, coalesce(c.market, sp.market) AS market,
           coalesce(c.deps, 0) AS deps, coalesce(c.stake, 0) AS stake, coalesce(c.ggr, 0) AS ggr,
           coalesce(c.ngr, 0) AS ngr, coalesce(c.rmps, 0) AS rmps, coalesce(c.ftds, 0) AS ftds,
           c.period IS NOT NULL AS has_rows
    FROM (SELECT * FROM per WHERE side = 'cur') c
    FULL JOIN spine sp ON c.period = sp.period AND c.market = sp.market
),
tot AS (
    SELECT c.*, coalesce(p.rmps, 0) AS prmps
    FROM cur c LEFT JOIN (SELECT * FROM per WHERE side = 'prev') p ON p.period = c.period AND p.market = c.market
),
kpis AS (
    SELECT period, market, 'DEPs' AS metric, deps AS value FROM tot
    UNION ALL SELECT period, market, 'STAKE', stake FROM tot
    UNION ALL SELECT period, market, 'GGR', ggr FROM tot
    UNION ALL SELECT period, market, 'NGR', ngr FROM tot
    UNION ALL SELECT period, market, 'Margin',
        CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM tot
)
SELECT period, market, metric, value FROM kpis
