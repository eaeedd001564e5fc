SELECT r.transaction_id AS refund_id, r.card_id, r.amount, p.transaction_id AS purchase_id,
       epoch_us(r.ts) - epoch_us(p.ts) AS gap_us
FROM tx r
LEFT JOIN tx p ON p.card_id = r.card_id AND p.merchant_id = r.merchant_id AND p.amount = -r.amount
              AND p.ts BETWEEN r.ts - INTERVAL 60 DAY AND r.ts
WHERE r.amount < 0
QUALIFY row_number() OVER (PARTITION BY r.transaction_id ORDER BY p.ts DESC, p.transaction_id DESC) = 1
