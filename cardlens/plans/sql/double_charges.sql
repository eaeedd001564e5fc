SELECT transaction_id, lag(transaction_id) OVER w AS previous_id, card_id, amount,
       epoch_us(ts) - epoch_us(lag(ts) OVER w) AS gap_us
FROM tx
WHERE amount > 0 AND card_id IS NOT NULL AND merchant_id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY card_id, merchant_id, amount ORDER BY ts, transaction_id)
QUALIFY gap_us <= 120000000
