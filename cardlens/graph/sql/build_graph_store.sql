SELECT 'user' AS kind, count(*) AS n_rows, 0::BIGINT AS n_dropped, NULL::DECIMAL(28,2) AS amount FROM user_ids
UNION ALL SELECT 'card', count(*), 0, NULL FROM cards
UNION ALL SELECT 'category', count(*), 0, NULL FROM mcc_codes
UNION ALL SELECT 'owns', count(*), (SELECT count(*) FROM cards) - count(*), NULL FROM edges WHERE etype = 'owns'
UNION ALL
SELECT 'spent_in', count(*), ((SELECT count(*) FROM tx) - coalesce(sum(n), 0))::BIGINT,
       coalesce(sum(amount), 0)::DECIMAL(28,2)
FROM edges WHERE etype = 'spent_in'
