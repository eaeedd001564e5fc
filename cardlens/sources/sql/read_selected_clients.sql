SELECT transaction_id, client_id, card_id, ts, amount, mcc FROM tx WHERE client_id IN (0, 1, 10, -1)
