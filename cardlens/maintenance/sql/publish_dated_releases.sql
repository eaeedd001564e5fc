WITH releases(release, known_before) AS (
    VALUES ('2019-07-01', TIMESTAMP '2019-07-01'), ('2020-01-01', TIMESTAMP '2020-01-01'), ('current', 'infinity')
), last_updates AS (
    SELECT * FROM releases JOIN updates ON changed_at < known_before
    QUALIFY row_number() OVER (PARTITION BY release, id ORDER BY changed_at DESC, update_id DESC) = 1
), last_fixes AS (
    SELECT * FROM releases JOIN fixes ON fixed_at < known_before
    QUALIFY row_number() OVER (PARTITION BY release, transaction_id ORDER BY fixed_at DESC, fix_id DESC) = 1
), people AS (
    SELECT release, id, credit_score, yearly_income
    FROM (FROM releases, users) ANTI JOIN last_updates USING (release, id)
    UNION ALL
    SELECT release, id, credit_score, yearly_income FROM last_updates WHERE NOT deleted
), payments AS (
    SELECT release, client_id, card_id, amount, mcc
    FROM (FROM releases JOIN tx ON posted_at < known_before) ANTI JOIN last_fixes USING (release, transaction_id)
    UNION ALL
    SELECT release, client_id, card_id, amount, mcc FROM last_fixes WHERE NOT voided
)
SELECT *,
       (SELECT count(*) FROM payments p WHERE p.release = people.release AND client_id = id) AS n_tx,
       (SELECT coalesce(sum(amount), 0) FROM payments p WHERE p.release = people.release AND client_id = id)
           ::DECIMAL(28,2) AS net_amount,
       (SELECT count(*) FROM cards WHERE client_id = id) AS n_cards,
       (SELECT count(DISTINCT mcc) FROM payments p JOIN cards USING (card_id) JOIN mcc_codes USING (mcc)
        WHERE p.release = people.release AND cards.client_id = id) AS n_categories
FROM people
