SELECT transaction_id, copies,
       CASE WHEN ts IS NULL THEN 'no_time'
            WHEN amount IS NULL THEN 'bad_amount'
            WHEN u.id IS NULL THEN 'unknown_user'
            WHEN c.card_id IS NULL THEN 'unknown_card'
            WHEN c.client_id <> tx.client_id THEN 'wrong_owner'
            ELSE 'clean' END AS status
FROM tx
JOIN (SELECT transaction_id, count(*) AS copies FROM transactions_data GROUP BY ALL) USING (transaction_id)
LEFT JOIN user_ids u ON u.id = tx.client_id
LEFT JOIN cards c ON c.card_id = tx.card_id
