-- Each tenure band's share of a market's deposits and NGR per period, and of their move.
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
tb AS (
    SELECT party_id, activity_date, ftd_since_months,
           CASE WHEN ftd_since_months = 0 THEN '[FTDs]' WHEN ftd_since_months <= 3 THEN '[1-3]'
                WHEN ftd_since_months <= 12 THEN '[4-12]' WHEN ftd_since_months <= 24 THEN '[13-24]' ELSE '[> 25]' END AS tenure_band
    FROM player_tenure WHERE ftd_since_months >= 0
),
tj AS (
    SELECT t.*, b.ftd_since_months, b.tenure_band
    FROM tagged t JOIN tb b ON b.party_id = t.party_id AND b.activity_date = t.activity_date
    WHERE t.activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
),
td AS (
    SELECT activity_date AS date, market, tenure_band,
           round_even(CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE), 0) AS deps,
           round_even(CAST(coalesce(sum(total_stake), 0) AS DOUBLE), 0) AS stake,
           round_even(CAST(coalesce(sum(total_ggr), 0) AS DOUBLE), 0) AS ggr,
           round_even(CAST(coalesce(sum(total_ngr), 0) AS DOUBLE), 0) AS ngr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds,
           CASE WHEN coalesce(sum(total_stake), 0) <> 0 THEN round_even(CAST(coalesce(sum(total_ggr), 0) AS DOUBLE)
                / CAST(coalesce(sum(total_stake), 0) AS DOUBLE) * 100 * 10, 0) / 10 END AS margin
    FROM tj GROUP BY 1, 2, 3
),
tret AS (
    SELECT date, market, tenure_band,
           coalesce(CASE WHEN lag(rmps) OVER w <> 0
                         THEN round_even((rmps - coalesce(ftds, 0)) * 100.0 / lag(rmps) OVER w * 100, 0) / 100 END, 0.0) AS retention
    FROM td WINDOW w AS (PARTITION BY market, tenure_band ORDER BY date)
),
l AS (
    SELECT date, market, tenure_band, 'DEPs' AS metric, deps AS v FROM td
    UNION ALL SELECT date, market, tenure_band, 'RMPs', rmps FROM td
    UNION ALL SELECT date, market, tenure_band, 'NGR', ngr FROM td
    UNION ALL SELECT date, market, tenure_band, 'STAKE', stake FROM td
    UNION ALL SELECT date, market, tenure_band, 'Margin', margin FROM td
    UNION ALL SELECT date, market, tenure_band, 'Retention', retention FROM tret
),
g AS (
    SELECT s.period, l.market, l.tenure_band, l.metric,
           CAST(sum(CASE WHEN s.side = 'cur' THEN CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) AS value,
           CAST(sum(CASE WHEN s.side = 'prev' THEN CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) AS previous
    FROM l JOIN spans s ON l.date BETWEEN s.s AND s.e WHERE s.side IN ('cur', 'prev')
    GROUP BY 1, 2, 3, 4
),
f AS (
    SELECT period, market, metric, tenure_band, coalesce(value, 0) AS value, coalesce(previous, 0) AS previous
    FROM g WHERE metric IN ('DEPs', 'NGR')
),
s AS (SELECT period, market, metric, sum(value) AS v, sum(previous) AS p FROM f GROUP BY ALL)
SELECT period, market, metric, tenure_band, value, previous, value - previous AS diff_absolute,
       value / nullif(v, 0) AS share, previous / nullif(p, 0) AS previous_share,
       (value - previous) / nullif(v - p, 0) AS share_of_change
FROM f JOIN s USING (period, market, metric)
