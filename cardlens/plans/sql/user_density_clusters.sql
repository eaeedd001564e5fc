WITH RECURSIVE close AS (
    SELECT id, other FROM distances WHERE km <= 3
), cores AS (
    SELECT id FROM close GROUP BY id HAVING count(*) >= 4
), reach AS (
    SELECT id, id AS origin FROM cores
    UNION
    SELECT other, origin FROM reach JOIN close USING (id) WHERE id IN (SELECT id FROM cores)
)
SELECT id,
       CASE WHEN id IN (SELECT id FROM cores) THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS role,
       min(origin) AS cluster_id
FROM located LEFT JOIN reach USING (id)
GROUP BY id
