-- Distinct player-to-campaign pairs of active campaigns with the campaign's market and device.
WITH attr AS (
    SELECT DISTINCT l.party_id, l.campaign_id, c.country_omega AS market, c.device_omega AS device
    FROM campaign_links l JOIN campaigns c ON l.campaign_id = c.campaign_id
    WHERE c.active = 1
)
SELECT party_id, campaign_id, market, device FROM attr
