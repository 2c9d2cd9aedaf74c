-- Each member player's total acquisition cost booked on the registration date, per campaign.
WITH attr AS (
    SELECT DISTINCT l.party_id, l.campaign_id, c.country_omega AS market, c.device_omega AS device
    FROM campaign_links l JOIN campaigns c ON l.campaign_id = c.campaign_id
    WHERE c.active = 1
), pc AS (SELECT party_id, coalesce(sum(cpa), 0) AS cpa FROM acquisition_costs GROUP BY party_id),
reg AS (
    SELECT CAST(p.reg_date AS DATE) AS date, m.campaign_id, m.market, m.device, sum(coalesce(pc.cpa, 0)) AS cost
    FROM attr m JOIN players p ON p.party_id = m.party_id LEFT JOIN pc ON pc.party_id = m.party_id
    GROUP BY 1, 2, 3, 4
)
SELECT date, campaign_id, market, device, cost FROM reg
