SELECT id, num_credit_cards AS declared, count(card_id) AS actual, count(card_id) - num_credit_cards AS delta
FROM users LEFT JOIN cards ON client_id = id
GROUP BY id, num_credit_cards
HAVING count(card_id) <> num_credit_cards
