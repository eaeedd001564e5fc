SELECT CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score // 50 * 50 END AS credit_band,
       nullif(lower(trim(card_type, ' ')), '') AS card_type,
       count(*) AS n_cards, count(DISTINCT client_id) AS n_owners, count(*) FILTER (n IS NULL) AS n_unused,
       coalesce(sum(credit_limit), 0)::DECIMAL(28,2) AS total_limit,
       coalesce(sum(n), 0)::BIGINT AS n_tx, coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
FROM cards
LEFT JOIN (SELECT client_id, card_id, count(*) AS n, sum(amount) AS amount FROM tx GROUP BY ALL) USING (client_id, card_id)
LEFT JOIN users ON id = client_id
GROUP BY 1, 2
