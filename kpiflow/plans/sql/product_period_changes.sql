-- Period comparison of category GGR and real-money players per market.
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
pd AS (
    SELECT activity_date AS date, market, game_category,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake_raw,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr_raw,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps
    FROM tagged
    WHERE activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
      AND game_category IS NOT NULL AND game_category NOT IN ('Loyalty', 'CASHBACK', 'OTHER MAN BONUS')
    GROUP BY 1, 2, 3
),
pdr AS (SELECT date, market, game_category, round_even(stake_raw, 0) AS stake, round_even(ggr_raw, 0) AS ggr, rmps FROM pd),
l AS (
    SELECT date, market, game_category, 'GGR' AS metric, ggr AS v FROM pdr
    UNION ALL SELECT date, market, game_category, 'RMPs', rmps FROM pdr
),
g AS (
    SELECT s.period, l.market, l.metric, l.game_category,
           sum(CASE WHEN s.side = 'cur' THEN v END) AS value, sum(CASE WHEN s.side = 'prev' THEN v END) AS previous
    FROM l JOIN spans s ON l.date BETWEEN s.s AND s.e WHERE s.side IN ('cur', 'prev')
    GROUP BY 1, 2, 3, 4
)
SELECT period, market, metric, game_category, value, previous, value - previous AS diff_absolute,
       CASE WHEN previous <> 0 THEN round_even((value - previous) / previous * 100 * 100, 0) / 100 END AS diff_percentage FROM g
