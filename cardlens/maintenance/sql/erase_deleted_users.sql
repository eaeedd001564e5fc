SELECT id,
       (SELECT count(*) FROM user_data p WHERE p.id = erased.id) AS n_profiles,
       (SELECT count(*) FROM card_data WHERE client_id = erased.id) AS n_cards,
       (SELECT count(*) FROM transactions_data WHERE client_id = erased.id) AS n_tx
FROM (SELECT id FROM user_updates GROUP BY id HAVING last(deleted ORDER BY changed_at, update_id)) erased
