WITH versions AS (
    SELECT card_id, mcc, amount, false AS is_new FROM tx
    UNION ALL
    SELECT card_id, mcc, amount, true FROM corrected_tx
)
SELECT 'card:' || card_id AS src, 'category:' || mcc AS dst,
       count(*) FILTER (WHERE NOT is_new) AS old_n,
       coalesce(sum(amount) FILTER (WHERE NOT is_new), 0)::DECIMAL(28,2) AS old_amount,
       count(*) FILTER (WHERE is_new) AS new_n,
       coalesce(sum(amount) FILTER (WHERE is_new), 0)::DECIMAL(28,2) AS new_amount
FROM versions SEMI JOIN cards USING (card_id) SEMI JOIN mcc_codes USING (mcc)
GROUP BY card_id, mcc
HAVING old_n <> new_n OR old_amount <> new_amount
