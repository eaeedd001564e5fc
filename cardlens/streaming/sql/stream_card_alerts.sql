SELECT transaction_id, 'unknown_card' AS alert, client_id, card_id FROM tx ANTI JOIN cards USING (card_id)
UNION ALL
SELECT transaction_id, 'wrong_owner', tx.client_id, card_id FROM tx JOIN cards USING (card_id)
WHERE tx.client_id <> cards.client_id
UNION ALL
SELECT transaction_id, 'expired_card', tx.client_id, card_id FROM tx JOIN cards USING (card_id)
WHERE ts::DATE > expires_on
