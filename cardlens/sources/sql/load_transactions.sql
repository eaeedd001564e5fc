SELECT file_path, client_id, transaction_id, card_id, ts, amount, mcc FROM good_records
