SELECT id, count(transaction_id) AS n_tx, count(DISTINCT mcc) AS n_categories,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM user_ids LEFT JOIN tx ON client_id = id
GROUP BY id
