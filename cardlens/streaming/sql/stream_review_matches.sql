SELECT transaction_id, client_id, amount, is_fraud, epoch_us(reviewed_at) - epoch_us(posted_at) AS delay_us
FROM tx JOIN fraud_reviews USING (transaction_id)
WHERE reviewed_at BETWEEN posted_at AND posted_at + INTERVAL 30 DAY
