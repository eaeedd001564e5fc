WITH days AS (
    SELECT DISTINCT card_id, merchant_id, amount, ts::DATE AS day
    FROM tx WHERE amount > 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND ts IS NOT NULL
)
SELECT card_id, merchant_id, amount, count(*) AS n_dates, count(*) FILTER (WHERE gap BETWEEN 26 AND 35) AS n_monthly,
       min(day) AS first_date, max(day) AS last_date
FROM (SELECT *, day - lag(day) OVER (PARTITION BY card_id, merchant_id, amount ORDER BY day) AS gap FROM days)
GROUP BY ALL
HAVING n_dates >= 4 AND n_monthly >= 0.75 * count(gap)
