-- Dirty-row counts of the activity fact per load day.
WITH d AS (
    SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS n
    FROM (SELECT DISTINCT * FROM player_activity) GROUP BY 1
)
SELECT CAST(a.loaded_at AS DATE) AS load_date,
       count(*) AS rows,
       count(*) - any_value(d.n) AS repeated,
       count(*) FILTER (WHERE CAST(a.loaded_at AS DATE) > a.activity_date + 1) AS late,
       count(*) FILTER (WHERE p.party_id IS NULL) AS unknown_player,
       count(*) FILTER (WHERE deposit_amount IS NULL OR withdrawal_amount IS NULL OR total_stake IS NULL
                        OR total_ggr IS NULL OR total_ngr IS NULL) AS null_amount,
       count(*) FILTER (WHERE rmp IS NULL OR ftd IS NULL OR retained IS NULL OR reactivated IS NULL) AS null_flag
FROM player_activity a
LEFT JOIN players p ON p.party_id = a.party_id
JOIN d ON d.load_date = CAST(a.loaded_at AS DATE)
GROUP BY 1
