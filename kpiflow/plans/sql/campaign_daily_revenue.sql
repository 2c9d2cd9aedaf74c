-- NGR per activity day and active campaign, every activity row of a member player counted.
WITH attr AS (
    SELECT DISTINCT l.party_id, l.campaign_id, c.country_omega AS market, c.device_omega AS device
    FROM campaign_links l JOIN campaigns c ON l.campaign_id = c.campaign_id
    WHERE c.active = 1
)
SELECT a.activity_date AS date, m.campaign_id, m.market, m.device, sum(coalesce(a.total_ngr, 0)) AS ngr
FROM player_activity a JOIN attr m ON a.party_id = m.party_id
GROUP BY 1, 2, 3, 4
