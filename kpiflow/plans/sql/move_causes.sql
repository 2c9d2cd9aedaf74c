-- The narrowest segments without which a period's move is at most half as large.
WITH spans(period, s, e, ps, pe) AS (
    VALUES ('Yesterday', DATE '2025-10-21', DATE '2025-10-21', DATE '2025-10-20', DATE '2025-10-20'),
           ('7 days', DATE '2025-10-15', DATE '2025-10-21', DATE '2025-10-08', DATE '2025-10-14'),
           ('30 days', DATE '2025-09-22', DATE '2025-10-21', DATE '2025-08-23', DATE '2025-09-21'),
           ('MTD', DATE '2025-10-01', DATE '2025-10-21', DATE '2025-09-01', DATE '2025-09-21')
),
months AS (SELECT party_id, activity_date, min(ftd_since_months) AS m FROM player_tenure WHERE ftd_since_months >= 0 GROUP BY ALL),
facts AS (
    SELECT a.activity_date, deposit_amount, total_stake, total_ggr, total_ngr, coalesce(game_category, 'unknown') AS game_category,
           CASE WHEN upper(trim(country)) IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN upper(trim(country))
                WHEN country IS NOT NULL THEN 'Others' ELSE 'unknown' END AS country,
           coalesce(brand_id::VARCHAR, 'unknown') AS brand,
           CASE WHEN m = 0 THEN '[FTDs]' WHEN m <= 3 THEN '[1-3]' WHEN m <= 12 THEN '[4-12]' WHEN m <= 24 THEN '[13-24]'
                WHEN m > 24 THEN '[> 25]' ELSE 'unknown' END AS tenure_band
    FROM player_activity a LEFT JOIN players USING (party_id) LEFT JOIN months t ON t.party_id = a.party_id AND t.activity_date = a.activity_date
),
amounts AS (
    SELECT period, activity_date >= s AS now, country, brand, tenure_band, game_category,
           unnest(['DEPs', 'STAKE', 'GGR', 'NGR']) AS metric,
           coalesce(unnest([deposit_amount, total_stake, total_ggr, total_ngr]), 0) AS amount
    FROM facts JOIN spans ON activity_date BETWEEN s AND e OR activity_date BETWEEN ps AND pe
),
moves AS (
    SELECT period, metric, country, brand, tenure_band, game_category,
           coalesce(sum(amount) FILTER (now), 0)::DECIMAL(38, 4) AS value, coalesce(sum(amount) FILTER (NOT now), 0)::DECIMAL(38, 4) AS previous
    FROM amounts GROUP BY period, metric, CUBE (country, brand, tenure_band, game_category)
),
totals AS (
    SELECT period, metric, value - previous AS total FROM moves
    WHERE country IS NULL AND brand IS NULL AND tenure_band IS NULL AND game_category IS NULL AND value <> previous
),
explaining AS (
    SELECT moves.*, value - previous AS diff_absolute, total FROM moves JOIN totals USING (period, metric)
    WHERE 2 * abs(total - (value - previous)) <= abs(total)
)
SELECT period, metric, country, brand, tenure_band, game_category, value, previous, diff_absolute, diff_absolute::DOUBLE / total::DOUBLE AS share_of_change
FROM explaining w
WHERE NOT EXISTS (
    FROM explaining n
    WHERE n.period = w.period AND n.metric = w.metric
      AND (w.country IS NULL OR n.country = w.country) AND (w.brand IS NULL OR n.brand = w.brand)
      AND (w.tenure_band IS NULL OR n.tenure_band = w.tenure_band) AND (w.game_category IS NULL OR n.game_category = w.game_category)
      AND (n.country, n.brand, n.tenure_band, n.game_category) IS DISTINCT FROM (w.country, w.brand, w.tenure_band, w.game_category)
)
