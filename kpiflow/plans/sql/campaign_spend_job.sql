-- Booked spend per active campaign and day, against the NGR of players it last paid for.
-- The ratio is a double here; rounding it to 9 digits first restores values that end in .5.
WITH booked AS (
    SELECT b.*, CAST(booked_at AS DATE) AS day, country_omega AS market, device_omega AS device
    FROM spend_bookings b JOIN campaigns USING (campaign_id)
    WHERE active = 1 AND CAST(booked_at AS DATE) <= DATE '2025-10-21'
),
players_days AS (
    SELECT party_id, activity_date, sum(coalesce(total_ngr, 0)) AS ngr
    FROM player_activity WHERE activity_date <= DATE '2025-10-21' GROUP BY ALL
),
credited AS (
    SELECT a.activity_date AS date, a.ngr, arg_max(b.campaign_id, {'t': b.booked_at, 'id': b.booking_id}) AS campaign_id
    FROM players_days a JOIN booked b ON a.party_id = b.party_id AND b.amount > 0 AND b.day <= a.activity_date
    GROUP BY a.party_id, a.activity_date, a.ngr
),
ledger AS (
    SELECT campaign_id, date, sum(spend)::DECIMAL(38, 4) AS spend, sum(ngr)::DECIMAL(38, 4) AS ngr
    FROM (SELECT campaign_id, day AS date, coalesce(amount, 0) AS spend, 0 AS ngr FROM booked
          UNION ALL SELECT campaign_id, date, 0, ngr FROM credited)
    GROUP BY ALL
),
running AS (
    SELECT *, sum(spend) OVER (PARTITION BY campaign_id ORDER BY date) AS cum_spend,
           sum(ngr) OVER (PARTITION BY campaign_id ORDER BY date) AS cum_ngr, sum(spend) OVER (PARTITION BY campaign_id) AS total
    FROM ledger
)
SELECT date, campaign_id, country_omega AS market, device_omega AS device, spend, ngr, cum_spend, cum_ngr,
       CASE WHEN cum_spend > 0 THEN round_even(round(cum_ngr::DOUBLE * 100 / cum_spend::DOUBLE, 9), 0) ELSE 0 END::DOUBLE AS roi
FROM running JOIN campaigns USING (campaign_id)
WHERE total > 0
