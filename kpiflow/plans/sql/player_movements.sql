-- Real-money players kept, lost, returned and new per period and market.
WITH pl AS (SELECT party_id, upper(trim(country)) AS cc, brand_id FROM players),
a AS (SELECT a.*, pl.cc, pl.brand_id, CASE WHEN cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN cc
             WHEN cc IS NOT NULL THEN 'Others' END AS home
      FROM player_activity a LEFT JOIN pl USING (party_id)),
tagged AS (
    SELECT 'ALL' AS market, * FROM a
    UNION ALL SELECT home, * FROM a WHERE home IS NOT NULL
    UNION ALL SELECT 'GCC', * FROM a WHERE brand_id = 1 AND cc <> 'EG'
    UNION ALL SELECT 'BET', * FROM a WHERE brand_id = 6
),
spans(period, s, e, ps, pe) AS (
    VALUES ('Yesterday', DATE '2025-10-21', DATE '2025-10-21', DATE '2025-10-20', DATE '2025-10-20'),
           ('7 days', DATE '2025-10-15', DATE '2025-10-21', DATE '2025-10-08', DATE '2025-10-14'),
           ('30 days', DATE '2025-09-22', DATE '2025-10-21', DATE '2025-08-23', DATE '2025-09-21'),
           ('MTD', DATE '2025-10-01', DATE '2025-10-21', DATE '2025-09-01', DATE '2025-09-21')
),
seen AS (
    SELECT period, market, party_id, bool_or(activity_date BETWEEN s AND e) AS now,
           bool_or(activity_date BETWEEN ps AND pe) AS before, bool_or(activity_date < s) AS known
    FROM tagged, spans WHERE rmp = 1 GROUP BY ALL
)
SELECT period, market, count(*) FILTER (before) AS previous_players, count(*) FILTER (now AND before) AS kept,
       count(*) FILTER (before AND NOT now) AS lost, count(*) FILTER (now AND NOT before AND known) AS returned,
       count(*) FILTER (now AND NOT before AND NOT known) AS new_players, count(*) FILTER (now) AS current_players,
       CASE WHEN previous_players > 0 THEN round_even(kept / previous_players * 100.0::DOUBLE, 2) END AS kept_percentage
FROM seen WHERE now OR before GROUP BY ALL
