SELECT mcc, description, count(transaction_id) AS n_tx
FROM mcc_codes LEFT JOIN tx USING (mcc)
WHERE contains(lower(description), 'economy') AND mcc BETWEEN '0500' AND '7999'
GROUP BY ALL
