SELECT client_id, count(*) AS n_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM tx
GROUP BY client_id
