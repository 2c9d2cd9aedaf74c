-- Activity rows from 2025-08-22 to 2025-10-21 with every source column.
SELECT * FROM player_activity WHERE activity_date BETWEEN DATE '2025-08-22' AND DATE '2025-10-21'
