-- Every player's reporting markets.
WITH pl AS (SELECT party_id, upper(trim(country)) AS cc, brand_id FROM players)
SELECT party_id, 'ALL' AS market FROM pl
UNION ALL SELECT party_id, CASE WHEN cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN cc ELSE 'Others' END FROM pl WHERE cc IS NOT NULL
UNION ALL SELECT party_id, 'GCC' FROM pl WHERE brand_id = 1 AND cc IS NOT NULL AND cc <> 'EG'
UNION ALL SELECT party_id, 'BET' FROM pl WHERE brand_id = 6
