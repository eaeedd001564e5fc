SELECT * FROM (
    SELECT card_id, date_trunc('month', posted_at)::DATE AS month, transaction_id, posted_at,
           sum(amount) OVER (PARTITION BY card_id, month ORDER BY posted_at, transaction_id)::DECIMAL(28,2) AS running_amount,
           credit_limit
    FROM tx JOIN cards USING (card_id)
    WHERE amount IS NOT NULL AND credit_limit > 0
)
WHERE running_amount > credit_limit
QUALIFY row_number() OVER (PARTITION BY card_id, month ORDER BY posted_at, transaction_id) = 1
