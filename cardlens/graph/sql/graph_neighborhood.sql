WITH RECURSIVE walks AS (
    SELECT 'user:' || id AS seed, 'user:' || id AS vid, 0 AS hops FROM (SELECT id FROM user_ids ORDER BY id LIMIT 3)
    UNION
    SELECT seed, neighbor, hops + 1 FROM walks JOIN links USING (vid) WHERE hops < 3
)
SELECT seed, vid, min(hops)::INT AS hops FROM walks GROUP BY ALL
