WITH marked AS (
    SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY client_id ORDER BY ts) + INTERVAL 30 MINUTE, true) AS opens
    FROM tx WHERE ts IS NOT NULL
)
SELECT client_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_tx,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY client_id ORDER BY ts) AS trip FROM marked)
GROUP BY client_id, trip
