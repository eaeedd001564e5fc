SELECT transaction_id, client_id, amount, mcc, description FROM transactions_data LEFT JOIN mcc_codes USING (mcc)
