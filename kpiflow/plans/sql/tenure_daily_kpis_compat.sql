-- Tenure-band daily KPIs whose Margin adds the margins of each month value in the band.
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
mm AS (
    SELECT activity_date AS date, market, tenure_band, ftd_since_months,
           CASE WHEN coalesce(sum(total_stake), 0) <> 0 THEN CAST(coalesce(sum(total_ggr), 0) AS DOUBLE)
                / CAST(coalesce(sum(total_stake), 0) AS DOUBLE) * 100 END AS m
    FROM tj GROUP BY 1, 2, 3, 4
),
ms AS (SELECT date, market, tenure_band, round_even(sum(m) * 10, 0) / 10 AS margin FROM mm GROUP BY 1, 2, 3),
net AS (
    SELECT activity_date AS date, market, tenure_band,
           round_even(CAST(coalesce(sum(deposit_amount), 0) - coalesce(sum(withdrawal_amount), 0) AS DOUBLE), 0) AS net
    FROM tj GROUP BY 1, 2, 3
)
SELECT date, market, tenure_band, 'DEPs' AS metric, deps AS value FROM td
UNION ALL SELECT date, market, tenure_band, 'STAKE', stake FROM td
UNION ALL SELECT date, market, tenure_band, 'GGR', ggr FROM td
UNION ALL SELECT date, market, tenure_band, 'NGR', ngr FROM td
UNION ALL SELECT date, market, tenure_band, 'RMPs', rmps FROM td
UNION ALL SELECT date, market, tenure_band, 'FTDs', ftds FROM td
UNION ALL SELECT date, market, tenure_band, 'NET', net FROM net
UNION ALL SELECT date, market, tenure_band, 'Margin', margin FROM ms
