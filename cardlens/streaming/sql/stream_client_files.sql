SELECT transaction_id, client_id, card_id, ts, amount, mcc, file_path
FROM good_records
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, file_path DESC, line DESC) = 1
