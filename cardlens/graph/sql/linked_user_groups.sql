WITH RECURSIVE ties AS (
    SELECT tx.client_id AS id, cards.client_id AS other FROM tx JOIN cards USING (card_id)
    WHERE tx.client_id IN (SELECT id FROM users) AND cards.client_id IN (SELECT id FROM users)
    UNION
    SELECT a.id, b.id FROM homes a JOIN homes b ON a.home = b.home WHERE a.home IS NOT NULL
), both_ways AS (
    SELECT id, other FROM ties UNION SELECT other, id FROM ties
), reach AS (
    SELECT id, id AS origin FROM users
    UNION
    SELECT other, origin FROM reach JOIN both_ways USING (id) WHERE origin < other
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reach GROUP BY id
