-- Each non-ALL market's share of 30-day deposits and NGR over all non-ALL markets together.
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
    SELECT market, CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) AS deps,
           CAST(coalesce(sum(total_ngr), 0) AS DOUBLE) AS ngr
    FROM tagged
    WHERE market <> 'ALL' AND activity_date BETWEEN DATE '2025-09-22' AND DATE '2025-10-21'
    GROUP BY 1
),
t AS (SELECT sum(deps) AS dt, sum(ngr) AS nt FROM m)
SELECT market, CASE WHEN dt <> 0 THEN deps / dt END AS dep_share, CASE WHEN nt <> 0 THEN ngr / nt END AS ngr_share
FROM m, t
