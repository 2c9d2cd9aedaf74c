-- Distinct tenure rows with their band of months since the first deposit.
SELECT DISTINCT party_id, activity_date, ftd_since_months,
       CASE WHEN ftd_since_months = 0 THEN '[FTDs]' WHEN ftd_since_months <= 3 THEN '[1-3]'
            WHEN ftd_since_months <= 12 THEN '[4-12]' WHEN ftd_since_months <= 24 THEN '[13-24]' ELSE '[> 25]' END AS tenure_band
FROM player_tenure WHERE ftd_since_months >= 0
