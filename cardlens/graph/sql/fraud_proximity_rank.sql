WITH RECURSIVE pairs AS (
    SELECT DISTINCT 'card:' || card_id AS card, 'merchant:' || merchant_id AS merchant
    FROM transactions_data WHERE card_id IS NOT NULL AND merchant_id IS NOT NULL
), arcs AS (
    SELECT *, count(*) OVER (PARTITION BY vid) AS degree
    FROM (SELECT card AS vid, merchant AS neighbor FROM pairs UNION ALL SELECT merchant, card FROM pairs)
), defrauded AS (
    SELECT 'card:' || card_id AS vid FROM transactions_data JOIN fraud_reviews USING (transaction_id)
    WHERE is_fraud AND card_id IS NOT NULL
), starts AS (
    SELECT *, CASE WHEN is_seed THEN 1 / count(*) OVER (PARTITION BY is_seed) ELSE 0 END AS initial
    FROM (SELECT DISTINCT vid, vid IN (SELECT vid FROM defrauded) AS is_seed FROM arcs)
), steps AS (
    SELECT 0 AS step, vid, is_seed, initial AS score FROM starts
    UNION ALL
    SELECT step + 1, s.vid, s.is_seed, 0.15 * initial + 0.85 * sum(score / degree)
    FROM steps JOIN arcs USING (vid) JOIN starts s ON s.vid = neighbor WHERE step < 10
    GROUP BY step, s.vid, s.is_seed, initial
)
SELECT vid, is_seed, score FROM steps WHERE step = 10
