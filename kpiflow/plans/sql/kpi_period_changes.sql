-- Rounded daily KPIs summed per reporting period against the span before it, current keys only.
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
spans(period, side, s, e) AS (
    VALUES ('Yesterday', 'cur', DATE '2025-10-21', DATE '2025-10-21'),
           ('Yesterday', 'prev', DATE '2025-10-20', DATE '2025-10-20'),
           ('7 days', 'cur', DATE '2025-10-15', DATE '2025-10-21'),
           ('7 days', 'prev', DATE '2025-10-08', DATE '2025-10-14'),
           ('30 days', 'cur', DATE '2025-09-22', DATE '2025-10-21'),
           ('30 days', 'prev', DATE '2025-08-23', DATE '2025-09-21'),
           ('MTD', 'cur', DATE '2025-10-01', DATE '2025-10-21'),
           ('MTD', 'prev', DATE '2025-09-01', DATE '2025-09-21')
),
long AS (
    SELECT date, market, 'DEPs' AS metric, deps AS v FROM daily
    UNION ALL SELECT date, market, 'STAKE', stake FROM daily
    UNION ALL SELECT date, market, 'GGR', ggr FROM daily
    UNION ALL SELECT date, market, 'NGR', ngr FROM daily
    UNION ALL SELECT date, market, 'RMPs', rmps FROM daily
    UNION ALL SELECT date, market, 'FTDs', ftds FROM daily
),
agg AS (
    SELECT s.period, l.market, l.metric,
           sum(CASE WHEN s.side = 'cur' THEN v END) AS value,
           sum(CASE WHEN s.side = 'prev' THEN v END) AS previous,
           count(CASE WHEN s.side = 'cur' THEN 1 END) AS n_cur
    FROM long l JOIN spans s ON l.date BETWEEN s.s AND s.e
    GROUP BY 1, 2, 3
),
cur AS (SELECT * FROM agg WHERE n_cur > 0),
margin AS (
    SELECT g.period, g.market, 'Margin' AS metric,
           CASE WHEN st.value > 0 THEN g.value / st.value * 100 END AS value,
           CASE WHEN st.previous > 0 THEN g.previous / st.previous * 100 END AS previous
    FROM cur g JOIN cur st ON g.period = st.period AND g.market = st.market AND st.metric = 'STAKE'
    WHERE g.metric = 'GGR'
),
allm AS (SELECT period, market, metric, value, previous FROM cur UNION ALL SELECT * FROM margin)
SELECT period, market, metric, value, previous, value - previous AS diff_absolute,
       CASE WHEN previous <> 0 THEN round_even((value - previous) / previous * 100 * 100, 0) / 100 END AS diff_percentage
FROM allm
