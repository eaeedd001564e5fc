SELECT 'card:' || card_id AS src, 'category:' || mcc AS dst, count(*) AS n,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS amount, min(ts) AS first_ts, max(ts) AS last_ts
FROM listed_tx SEMI JOIN cards USING (card_id)
GROUP BY card_id, mcc
