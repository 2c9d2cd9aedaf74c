-- Cost and revenue of each month's new players per market and age in months, and when revenue covers the cost.
WITH new_players AS (
    SELECT party_id, upper(trim(country)) AS cc, brand_id, CAST(date_trunc('month', reg_date) AS DATE) AS cohort_month
    FROM players WHERE CAST(reg_date AS DATE) BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
),
members AS (
    SELECT cohort_month, party_id, 'ALL' AS market FROM new_players
    UNION ALL
    SELECT cohort_month, party_id, CASE WHEN cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN cc ELSE 'Others' END
    FROM new_players WHERE cc IS NOT NULL
    UNION ALL
    SELECT cohort_month, party_id, 'GCC' FROM new_players WHERE brand_id = 1 AND cc IS NOT NULL AND cc <> 'EG'
    UNION ALL
    SELECT cohort_month, party_id, 'BET' FROM new_players WHERE brand_id = 6
),
spent AS (SELECT party_id, sum(coalesce(cpa, 0)) AS cpa FROM acquisition_costs GROUP BY party_id),
sizes AS (
    SELECT cohort_month, market, count(*) AS players, coalesce(sum(cpa), 0) AS cost
    FROM members LEFT JOIN spent USING (party_id) GROUP BY ALL
),
grid AS (
    SELECT s.*, CAST(m.month AS DATE) AS month, CAST(date_diff('month', cohort_month, m.month) AS INTEGER) AS age
    FROM sizes s JOIN generate_series(DATE '2024-10-01', DATE '2025-10-01', INTERVAL 1 MONTH) m(month) ON m.month >= s.cohort_month
),
earned AS (
    SELECT cohort_month, market, activity_date, sum(coalesce(total_ngr, 0)) AS ngr
    FROM members JOIN player_activity USING (party_id)
    WHERE activity_date BETWEEN cohort_month AND DATE '2025-10-21' GROUP BY ALL
),
summed AS (
    SELECT g.cohort_month, g.market, g.age, any_value(g.players) AS players, any_value(g.cost) AS cost, coalesce(sum(e.ngr), 0) AS cum_ngr
    FROM grid g LEFT JOIN earned e ON e.cohort_month = g.cohort_month AND e.market = g.market
        AND e.activity_date < g.month + INTERVAL 1 MONTH
    GROUP BY g.cohort_month, g.market, g.age
)
SELECT *, CASE WHEN cost > 0 THEN round_even(CAST(cum_ngr AS DOUBLE) / CAST(cost AS DOUBLE) * 100, 0) ELSE 0 END AS roi,
       min(CASE WHEN cost > 0 AND cum_ngr >= cost THEN age END) OVER (PARTITION BY cohort_month, market) AS payback_age
FROM summed
