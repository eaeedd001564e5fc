WITH RECURSIVE around AS (
    SELECT vid, neighbor FROM links UNION ALL SELECT vid, vid FROM vertices
), steps AS (
    SELECT 0 AS step, vid, CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score::DOUBLE END AS credit_score,
           yearly_income::DOUBLE AS yearly_income
    FROM vertices LEFT JOIN users ON vid = 'user:' || id
    UNION ALL
    SELECT step + 1, neighbor, avg(credit_score), avg(yearly_income)
    FROM steps JOIN around USING (vid) WHERE step < 4
    GROUP BY step, neighbor
)
SELECT vid, credit_score, yearly_income FROM steps WHERE step = 4
