SELECT mcc, description, count(*) AS n_tx, count(DISTINCT client_id) AS n_clients,
       coalesce(sum(amount), 0)::DECIMAL(28,2) AS net_amount
FROM tx LEFT JOIN mcc_codes USING (mcc)
GROUP BY ALL
