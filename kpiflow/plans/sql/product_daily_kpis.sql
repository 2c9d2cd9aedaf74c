-- Daily stake, GGR, real-money players and margin per market and product category.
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
d AS (
    SELECT activity_date AS date, market, game_category,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps
    FROM tagged
    WHERE activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
      AND game_category IS NOT NULL AND game_category NOT IN ('Loyalty', 'CASHBACK', 'OTHER MAN BONUS')
    GROUP BY 1, 2, 3
)
SELECT date, market, game_category, 'STAKE' AS metric, round_even(stake, 0) AS value FROM d
UNION ALL SELECT date, market, game_category, 'GGR', round_even(ggr, 0) FROM d
UNION ALL SELECT date, market, game_category, 'RMPs', rmps FROM d
UNION ALL SELECT date, market, game_category, 'Margin',
    CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM d
