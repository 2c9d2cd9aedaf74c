-- Running cost and NGR per funded campaign and the return on investment, rounded after accumulating.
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
cum AS (
    SELECT date, campaign_id, market, device,
           sum(CAST(cost AS DECIMAL(38, 4))) OVER (PARTITION BY campaign_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS cc,
           sum(CAST(ngr AS DECIMAL(38, 4))) OVER (PARTITION BY campaign_id ORDER BY date ROWS UNBOUNDED PRECEDING) AS cn
    FROM ledger
),
q AS (
    SELECT *, CAST(cn * 10000 AS HUGEINT) * 100 AS a, CAST(cc * 10000 AS HUGEINT) AS b FROM cum
),
q2 AS (
    SELECT *, CASE WHEN b > 0 THEN (a - ((a % b) + b) % b) // b END AS fq FROM q
),
roi AS (
    SELECT date, campaign_id, market, device,
           round_even(CAST(cc AS DOUBLE), 0) AS cost, round_even(CAST(cn AS DOUBLE), 0) AS ngr,
           CASE WHEN b > 0 THEN CAST(fq + CASE WHEN 2 * (a - fq * b) > b THEN 1
                                           WHEN 2 * (a - fq * b) = b THEN abs(fq % 2) ELSE 0 END AS DOUBLE)
                ELSE 0.0 END AS roi
    FROM q2
)
SELECT date, campaign_id, market, device, 'COST' AS metric, cost AS value FROM roi
UNION ALL SELECT date, campaign_id, market, device, 'NGR', ngr FROM roi
UNION ALL SELECT date, campaign_id, market, device, 'ROI', roi FROM roi
