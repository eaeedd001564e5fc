SELECT transaction_id, tx.client_id, tx.card_id, ts, amount, mcc,
       cards.client_id AS card_owner_id, card_type, credit_limit,
       current_age, gender, latitude, longitude, yearly_income, total_debt, credit_score
FROM tx
LEFT JOIN cards ON cards.card_id = tx.card_id
LEFT JOIN users ON users.id = tx.client_id
