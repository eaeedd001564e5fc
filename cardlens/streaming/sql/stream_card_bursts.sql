SELECT card_id, period_start, count(*) AS n_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
FROM (
    SELECT card_id, amount, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS period_start
    FROM tx WHERE card_id IS NOT NULL AND ts IS NOT NULL
)
GROUP BY ALL
HAVING count(*) >= 5
