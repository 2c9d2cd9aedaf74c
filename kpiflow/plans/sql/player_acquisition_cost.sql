-- Summed cost per acquisition of each player; all-null costs give 0.
SELECT party_id, coalesce(sum(cpa), 0) AS cpa FROM acquisition_costs GROUP BY party_id
