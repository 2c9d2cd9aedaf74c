-- The child market and tenure band that drive each ranked anomaly.
WITH pl AS (SELECT party_id, upper(trim(country)) AS cc, brand_id FROM players),
tagged AS (
    SELECT 'ALL' AS market, a.* FROM player_activity a
    UNION ALL
    SELECT CASE WHEN p.cc IN ('AE','BH','EG','JO','KW','QA','SA','NZ') THEN p.cc ELSE 'Others' END, a.*
    FROM player_activity a JOIN pl p ON a.party_id = p.party_id WHERE p.cc IS NOT NULL
    UNION ALL
    SELECT 'GCC', a.* FROM player_activity a JOIN pl p ON a.party_id = p.party_id
    WHERE p.brand_id = 1 AND p.cc IS NOT NULL AND p.cc <> 'EG'
    UNION ALL
    SELECT 'BET', a.* FROM player_activity a JOIN pl p ON a.party_id = p.party_id WHERE p.brand_id = 6
),
spans(period, side, s, e) AS (
    VALUES ('Yesterday', 'cur', DATE '2025-10-21', DATE '2025-10-21'),
           ('Yesterday', 'prev', DATE '2025-10-20', DATE '2025-10-20'),
           ('Yesterday', 'before', DATE '2025-10-19', DATE '2025-10-19'),
           ('7 days', 'cur', DATE '2025-10-15', DATE '2025-10-21'),
           ('7 days', 'prev', DATE '2025-10-08', DATE '2025-10-14'),
           ('7 days', 'before', DATE '2025-10-01', DATE '2025-10-07'),
           ('30 days', 'cur', DATE '2025-09-22', DATE '2025-10-21'),
           ('30 days', 'prev', DATE '2025-08-23', DATE '2025-09-21'),
           ('30 days', 'before', DATE '2025-07-24', DATE '2025-08-22'),
           ('MTD', 'cur', DATE '2025-10-01', DATE '2025-10-21'),
           ('MTD', 'prev', DATE '2025-09-01', DATE '2025-09-21'),
           ('MTD', 'before', DATE '2025-08-01', DATE '2025-08-21')
),
tb AS (
    SELECT party_id, activity_date, ftd_since_months,
           CASE WHEN ftd_since_months = 0 THEN '[FTDs]' WHEN ftd_since_months <= 3 THEN '[1-3]'
                WHEN ftd_since_months <= 12 THEN '[4-12]' WHEN ftd_since_months <= 24 THEN '[13-24]' ELSE '[> 25]' END AS tenure_band
    FROM player_tenure WHERE ftd_since_months >= 0
),
tj AS (
    SELECT t.*, b.ftd_since_months, b.tenure_band
    FROM tagged t JOIN tb b ON b.party_id = t.party_id AND b.activity_date = t.activity_date
    WHERE t.activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
),
td AS (
    SELECT activity_date AS date, market, tenure_band,
           round_even(CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE), 0) AS deps,
           round_even(CAST(coalesce(sum(total_stake), 0) AS DOUBLE), 0) AS stake,
           round_even(CAST(coalesce(sum(total_ggr), 0) AS DOUBLE), 0) AS ggr,
           round_even(CAST(coalesce(sum(total_ngr), 0) AS DOUBLE), 0) AS ngr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds,
           CASE WHEN coalesce(sum(total_stake), 0) <> 0 THEN round_even(CAST(coalesce(sum(total_ggr), 0) AS DOUBLE)
                / CAST(coalesce(sum(total_stake), 0) AS DOUBLE) * 100 * 10, 0) / 10 END AS margin
    FROM tj GROUP BY 1, 2, 3
),
tret AS (
    SELECT date, market, tenure_band,
           coalesce(CASE WHEN lag(rmps) OVER w <> 0
                         THEN round_even((rmps - coalesce(ftds, 0)) * 100.0 / lag(rmps) OVER w * 100, 0) / 100 END, 0.0) AS retention
    FROM td WINDOW w AS (PARTITION BY market, tenure_band ORDER BY date)
),
l AS (
    SELECT date, market, tenure_band, 'DEPs' AS metric, deps AS v FROM td
    UNION ALL SELECT date, market, tenure_band, 'RMPs', rmps FROM td
    UNION ALL SELECT date, market, tenure_band, 'NGR', ngr FROM td
    UNION ALL SELECT date, market, tenure_band, 'STAKE', stake FROM td
    UNION ALL SELECT date, market, tenure_band, 'Margin', margin FROM td
    UNION ALL SELECT date, market, tenure_band, 'Retention', retention FROM tret
),
g AS (
    SELECT s.period, l.market, l.tenure_band, l.metric,
           CAST(sum(CASE WHEN s.side = 'cur' THEN CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) AS value,
           CAST(sum(CASE WHEN s.side = 'prev' THEN CAST(v AS DECIMAL(38, 6)) END) AS DOUBLE) AS previous
    FROM l JOIN spans s ON l.date BETWEEN s.s AND s.e WHERE s.side IN ('cur', 'prev')
    GROUP BY 1, 2, 3, 4
),
tchg AS (SELECT period, market, tenure_band, metric, value, previous, value - previous AS diff_absolute,
       CASE WHEN previous <> 0 THEN round_even((value - previous) / previous * 100 * 100, 0) / 100 END AS diff_percentage FROM g),
per AS (
    SELECT s.period, s.side, t.market,
           CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE) AS deps,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr,
           CAST(coalesce(sum(total_ngr), 0) AS DOUBLE) AS ngr,
           count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS rmps,
           count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS ftds
    FROM tagged t JOIN spans s ON t.activity_date BETWEEN s.s AND s.e
    WHERE s.side IN ('cur', 'prev')
    GROUP BY 1, 2, 3
),
spine AS (
    SELECT DISTINCT period, m.market FROM spans, (VALUES ('ALL'), ('Others')) m(market)
),
cur AS (
    SELECT coalesce(c.period, sp.period) AS period, coalesce(c.market, sp.market) AS market,
           coalesce(c.deps, 0) AS deps, coalesce(c.stake, 0) AS stake, coalesce(c.ggr, 0) AS ggr,
           coalesce(c.ngr, 0) AS ngr, coalesce(c.rmps, 0) AS rmps, coalesce(c.ftds, 0) AS ftds,
           c.period IS NOT NULL AS has_rows
    FROM (SELECT * FROM per WHERE side = 'cur') c
    FULL JOIN spine sp ON c.period = sp.period AND c.market = sp.market
),
tot AS (
    SELECT c.*, coalesce(p.rmps, 0) AS prmps
    FROM cur c LEFT JOIN (SELECT * FROM per WHERE side = 'prev') p ON p.period = c.period AND p.market = c.market
),
rets AS (
    SELECT period, market, 'RMPs' AS metric, CAST(rmps AS DOUBLE) AS value FROM tot
    UNION ALL SELECT period, market, 'FTDs', CAST(ftds AS DOUBLE) FROM tot
    UNION ALL SELECT period, market, 'Retention',
        CASE WHEN prmps = 0 THEN 0.0 ELSE round(CAST(rmps - ftds AS DOUBLE) / prmps * 100, 2) END FROM tot
),
daily AS (
    SELECT activity_date AS date, market,
           round_even(CAST(coalesce(sum(deposit_amount), 0) AS DOUBLE), 0) AS deps,
           round_even(CAST(coalesce(sum(total_stake), 0) AS DOUBLE), 0) AS stake,
           round_even(CAST(coalesce(sum(total_ggr), 0) AS DOUBLE), 0) AS ggr,
           round_even(CAST(coalesce(sum(total_ngr), 0) AS DOUBLE), 0) AS ngr,
           CAST(count(DISTINCT CASE WHEN rmp = 1 THEN party_id END) AS DOUBLE) AS rmps,
           CAST(count(DISTINCT CASE WHEN ftd = 1 THEN party_id END) AS DOUBLE) AS ftds,
           CAST(coalesce(sum(total_ggr), 0) AS DOUBLE) AS ggr_raw,
           CAST(coalesce(sum(total_stake), 0) AS DOUBLE) AS stake_raw
    FROM tagged
    WHERE activity_date BETWEEN DATE '2024-10-01' AND DATE '2025-10-21'
    GROUP BY 1, 2
),
dlong AS (
    SELECT date, market, 'DEPs' AS metric, deps AS v FROM daily
    UNION ALL SELECT date, market, 'STAKE', stake FROM daily
    UNION ALL SELECT date, market, 'GGR', ggr FROM daily
    UNION ALL SELECT date, market, 'NGR', ngr FROM daily
    UNION ALL SELECT date, market, 'RMPs', rmps FROM daily
    UNION ALL SELECT date, market, 'FTDs', ftds FROM daily
),
kagg AS (
    SELECT s.period, l.market, l.metric,
           sum(CASE WHEN s.side = 'cur' THEN v END) AS value,
           sum(CASE WHEN s.side = 'prev' THEN v END) AS previous,
           count(CASE WHEN s.side = 'cur' THEN 1 END) AS n_cur
    FROM dlong l JOIN spans s ON l.date BETWEEN s.s AND s.e
    WHERE s.side IN ('cur', 'prev')
    GROUP BY 1, 2, 3
),
kcur AS (SELECT * FROM kagg WHERE n_cur > 0),
kmargin AS (
    SELECT g.period, g.market, 'Margin' AS metric,
           CASE WHEN st.value > 0 THEN g.value / st.value * 100 END AS value,
           CASE WHEN st.previous > 0 THEN g.previous / st.previous * 100 END AS previous
    FROM kcur g JOIN kcur st ON g.period = st.period AND g.market = st.market AND st.metric = 'STAKE'
    WHERE g.metric = 'GGR'
),
kchanges AS (SELECT period, market, metric, value, previous FROM kcur UNION ALL SELECT * FROM kmargin),
rbase AS (
    SELECT s.period, d.market,
           sum(CASE WHEN s.side = 'prev' THEN rmps END) AS prev_rmps,
           sum(CASE WHEN s.side = 'prev' THEN ftds END) AS prev_ftds,
           sum(CASE WHEN s.side = 'before' THEN rmps END) AS before_rmps
    FROM daily d JOIN spans s ON d.date BETWEEN s.s AND s.e
    WHERE s.side IN ('prev', 'before')
    GROUP BY 1, 2
),
rchanges AS (
    SELECT r.period, r.market, r.metric, r.value,
           CASE WHEN b.before_rmps <> 0 THEN round_even((b.prev_rmps - b.prev_ftds) / b.before_rmps * 100 * 100, 0) / 100 END AS previous
    FROM rets r LEFT JOIN rbase b ON b.period = r.period AND b.market = r.market
    WHERE r.metric = 'Retention'
),
changes AS (
    SELECT period, market, metric, value, previous, value - previous AS diff_absolute,
       CASE WHEN previous <> 0 THEN round_even((value - previous) / previous * 100 * 100, 0) / 100 END AS diff_percentage
    FROM (SELECT * FROM kchanges UNION ALL SELECT * FROM rchanges)
),
anomalies AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY market, period
            ORDER BY abs(diff_percentage) DESC, diff_absolute DESC NULLS LAST, metric ASC) AS rank
        FROM changes WHERE diff_percentage IS NOT NULL AND abs(diff_percentage) >= 25
    ) WHERE rank <= 5
),
hier(parent, child, child_order) AS (
    VALUES ('ALL', 'AE', 0), ('ALL', 'QA', 1), ('ALL', 'SA', 2), ('ALL', 'JO', 3), ('ALL', 'BH', 4),
           ('ALL', 'NZ', 5), ('ALL', 'KW', 6), ('ALL', 'EG', 7), ('ALL', 'Others', 8),
           ('GCC', 'AE', 0), ('GCC', 'QA', 1), ('GCC', 'SA', 2), ('GCC', 'JO', 3), ('GCC', 'BH', 4), ('GCC', 'KW', 5),
           ('BET', 'NZ', 0)
),
kids AS (
    SELECT a.*, coalesce(h.child, a.market) AS child_market, coalesce(h.child_order, 0) AS child_order
    FROM anomalies a LEFT JOIN hier h ON h.parent = a.market
),
cand AS (
    SELECT k.market, k.period, k.rank, k.child_market, k.child_order, t.tenure_band,
           t.value AS child_value, t.previous AS child_previous, t.diff_absolute AS child_diff_absolute,
           t.diff_percentage AS child_diff_percentage,
           CASE WHEN k.diff_percentage < 0 THEN t.diff_percentage ELSE -t.diff_percentage END AS directed,
           list_position(['[FTDs]', '[1-3]', '[4-12]', '[13-24]', '[> 25]'], t.tenure_band) AS band_order
    FROM kids k JOIN tchg t ON t.period = k.period AND t.market = k.child_market AND upper(t.metric) = upper(k.metric)
),
best_band AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY market, period, rank, child_market
            ORDER BY directed ASC NULLS LAST, band_order ASC NULLS LAST, tenure_band) AS r
        FROM cand
    ) WHERE r = 1
),
best AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY market, period, rank
            ORDER BY abs(child_diff_percentage) DESC NULLS LAST, child_order ASC, child_market) AS r2
        FROM best_band
    ) WHERE r2 = 1
)
SELECT a.market, a.period, CAST(a.rank AS INTEGER) AS rank, a.metric, b.child_market, b.tenure_band,
       b.child_value, b.child_previous, b.child_diff_absolute, b.child_diff_percentage
FROM anomalies a LEFT JOIN best b ON b.market = a.market AND b.period = a.period AND b.rank = a.rank
