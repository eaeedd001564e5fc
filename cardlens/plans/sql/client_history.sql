SELECT transaction_id, client_id, ts, amount,
       row_number() OVER w AS seq,
       epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_us,
       coalesce(sum(amount) OVER w, 0)::DECIMAL(28,2) AS running_amount
FROM tx
WINDOW w AS (PARTITION BY client_id ORDER BY ts NULLS LAST, transaction_id)
