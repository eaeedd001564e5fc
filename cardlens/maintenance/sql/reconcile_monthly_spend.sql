WITH members AS (
    SELECT 'raw' AS part, ts, mcc, amount FROM tx
    UNION ALL SELECT 'removed', ts, mcc, amount FROM tx WHERE transaction_id IN (SELECT transaction_id FROM fixes)
    UNION ALL SELECT 'added', ts, mcc, amount FROM corrected_tx WHERE origin <> 'kept'
    UNION ALL
    SELECT CASE WHEN ts IS NULL OR amount IS NULL OR t.client_id NOT IN (SELECT id FROM user_ids)
                     OR c.card_id IS NULL OR c.client_id <> t.client_id
                THEN 'quarantined' ELSE 'clean' END, ts, mcc, amount
    FROM corrected_tx t LEFT JOIN cards c ON c.card_id = t.card_id
)
SELECT date_trunc('month', ts)::DATE AS month, mcc,
       count(*) FILTER (part = 'raw') AS n_raw,
       coalesce(sum(amount) FILTER (part = 'raw'), 0)::DECIMAL(28,2) AS raw_amount,
       count(*) FILTER (part = 'removed') AS n_removed,
       coalesce(sum(amount) FILTER (part = 'removed'), 0)::DECIMAL(28,2) AS removed_amount,
       count(*) FILTER (part = 'added') AS n_added,
       coalesce(sum(amount) FILTER (part = 'added'), 0)::DECIMAL(28,2) AS added_amount,
       count(*) FILTER (part = 'quarantined') AS n_quarantined,
       coalesce(sum(amount) FILTER (part = 'quarantined'), 0)::DECIMAL(28,2) AS quarantined_amount,
       count(*) FILTER (part = 'clean') AS n_clean,
       coalesce(sum(amount) FILTER (part = 'clean'), 0)::DECIMAL(28,2) AS clean_amount
FROM members
GROUP BY 1, 2
