SELECT 'card_unknown_user' AS rule, card_id AS row_id FROM cards ANTI JOIN user_ids ON client_id = id
UNION ALL SELECT 'tx_unknown_user', transaction_id FROM tx ANTI JOIN user_ids ON client_id = id
UNION ALL SELECT 'tx_unknown_card', transaction_id FROM tx ANTI JOIN cards USING (card_id)
UNION ALL SELECT 'tx_unknown_mcc', transaction_id FROM tx ANTI JOIN mcc_codes USING (mcc)
UNION ALL SELECT 'tx_wrong_owner', transaction_id FROM tx JOIN cards USING (card_id) WHERE tx.client_id <> cards.client_id
