WITH steps AS (
    SELECT lag(mcc) OVER w AS from_mcc, mcc AS to_mcc, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_us
    FROM listed_tx WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY client_id ORDER BY ts, transaction_id)
)
SELECT from_mcc, to_mcc, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY from_mcc) AS probability,
       avg(gap_us) / 1e6 AS mean_gap_s
FROM steps WHERE from_mcc IS NOT NULL
GROUP BY from_mcc, to_mcc
