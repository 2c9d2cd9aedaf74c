-- Funded campaigns, cost, NGR and return per campaign market and device up to 2025-10-21.
WITH attr AS (
    SELECT DISTINCT l.party_id, l.campaign_id, c.country_omega AS market, c.device_omega AS device
    FROM campaign_links l JOIN campaigns c ON l.campaign_id = c.campaign_id
    WHERE c.active = 1
),
pc AS (SELECT party_id, coalesce(sum(cpa), 0) AS cpa FROM acquisition_costs GROUP BY party_id),
reg AS (
    SELECT CAST(p.reg_date AS DATE) AS date, m.campaign_id, m.market, m.device, sum(coalesce(pc.cpa, 0)) AS cost
    FROM attr m JOIN players p ON p.party_id = m.party_id LEFT JOIN pc ON pc.party_id = m.party_id
    GROUP BY 1, 2, 3, 4
),
rev AS (
    SELECT a.activity_date AS date, m.campaign_id, sum(coalesce(a.total_ngr, 0)) AS ngr
    FROM player_activity a JOIN attr m ON a.party_id = m.party_id
    GROUP BY 1, 2
),
funded AS (SELECT campaign_id FROM reg GROUP BY campaign_id HAVING sum(cost) > 0),
keys_ AS (SELECT date, campaign_id FROM rev UNION SELECT date, campaign_id FROM reg),
ledger AS (
    SELECT k.date, k.campaign_id, c.country_omega AS market, c.device_omega AS device,
           CAST(coalesce(g.cost, 0) AS DOUBLE) AS cost, CAST(coalesce(r.ngr, 0) AS DOUBLE) AS ngr
    FROM keys_ k
    JOIN funded f ON f.campaign_id = k.campaign_id
    JOIN campaigns c ON c.campaign_id = k.campaign_id
    LEFT JOIN reg g ON g.date = k.date AND g.campaign_id = k.campaign_id
    LEFT JOIN rev r ON r.date = k.date AND r.campaign_id = k.campaign_id
),
g AS (
    SELECT upper(trim(market)) AS market, lower(trim(device)) AS device, count(DISTINCT campaign_id) AS campaigns,
           sum(CAST(cost AS DECIMAL(38, 4))) AS cost, sum(CAST(ngr AS DECIMAL(38, 4))) AS ngr
    FROM ledger WHERE date <= DATE '2025-10-21'
    GROUP BY ALL
)
SELECT market, device, campaigns, CAST(cost AS DOUBLE) AS cost, CAST(ngr AS DOUBLE) AS ngr,
       CASE WHEN cost > 0 THEN round_even(CAST(ngr AS DOUBLE) * 100 / CAST(cost AS DOUBLE), 2) END AS roi
FROM g
