-- What each country and game category added to a market's move in money figures.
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
long AS (
    SELECT market, activity_date, coalesce(home, 'unknown') AS country, coalesce(game_category, 'unknown') AS game_category,
           unnest(['DEPs', 'STAKE', 'GGR', 'NGR']) AS metric,
           unnest([deposit_amount, total_stake, total_ggr, total_ngr]) AS amount
    FROM tagged
),
members AS (
    SELECT market, activity_date, metric, amount, 'country' AS dimension, country AS member FROM long
    UNION ALL SELECT market, activity_date, metric, amount, 'game_category', game_category FROM long
),
moves AS (
    SELECT period, market, metric, dimension, member,
           coalesce(sum(amount) FILTER (activity_date BETWEEN s AND e), 0)::DECIMAL(38, 4) AS value,
           coalesce(sum(amount) FILTER (activity_date BETWEEN ps AND pe), 0)::DECIMAL(38, 4) AS previous
    FROM members JOIN spans ON activity_date BETWEEN s AND e OR activity_date BETWEEN ps AND pe
    GROUP BY ALL
),
totals AS (SELECT period, market, metric, dimension, sum(value) - sum(previous) AS total FROM moves GROUP BY ALL)
SELECT period, market, metric, dimension, member, value, previous, value - previous AS diff_absolute,
       CASE WHEN total <> 0 THEN (value - previous)::DOUBLE / total::DOUBLE END AS share_of_change
FROM moves JOIN totals USING (period, market, metric, dimension)
