-- Daily KPIs per market and tenure band; every tenure row of the player-day joins.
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
tb AS (
    SELECT party_id, activity_date, ftd_since_months,
           CASE WHEN ftd_since_months = 0 THEN '[FTDs]' WHEN ftd_since_months <= 3 THEN '[1-3]'
                WHEN ftd_since_months <= 12 THEN '[4-12]' WHEN ftd_since_months <= 24 THEN '[13-24]' ELSE '[> 25]' END AS tenure_band
    FROM player_tenure WHERE ftd_since_months >= 0
),
d AS (
    SELECT t.activity_date AS date, t.market, b.tenure_band,
           CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) AS deps,
           CAST(coalesce(sum(withdrawal_amount), 0) AS DOUBLE) AS wd,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr,
           CAST(coalesce(sum(total_ngr), 0) AS DOUBLE) AS ngr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN t.party_id END) AS DOUBLE) AS rmps,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN t.party_id END) AS DOUBLE) AS ftds,
           CAST(coalesce(sum(deposit_amount), 0) - coalesce(sum(withdrawal_amount), 0) AS DOUBLE) AS net
    FROM tagged t JOIN tb b ON b.party_id = t.party_id AND b.activity_date = t.activity_date
    WHERE t.activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
    GROUP BY 1, 2, 3
)
SELECT date, market, tenure_band, 'DEPs' AS metric, round_even(deps, 0) AS value FROM d
UNION ALL SELECT date, market, tenure_band, 'STAKE', round_even(stake, 0) FROM d
UNION ALL SELECT date, market, tenure_band, 'GGR', round_even(ggr, 0) FROM d
UNION ALL SELECT date, market, tenure_band, 'NGR', round_even(ngr, 0) FROM d
UNION ALL SELECT date, market, tenure_band, 'RMPs', rmps FROM d
UNION ALL SELECT date, market, tenure_band, 'FTDs', ftds FROM d
UNION ALL SELECT date, market, tenure_band, 'NET', round_even(net, 0) FROM d
UNION ALL SELECT date, market, tenure_band, 'Margin',
    CASE WHEN stake <> 0 THEN round_even(ggr / stake * 100 * 10, 0) / 10 END FROM d
