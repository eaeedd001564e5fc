WITH numbered AS (
    SELECT vid, row_number() OVER (
        ORDER BY list_position(['user', 'card', 'category'], vtype),
                 CASE WHEN vtype <> 'category' THEN split_part(vid, ':', 2)::BIGINT END, vid
    ) - 1 AS vertex_index
    FROM vertices
), lists AS (
    SELECT src AS vid, list(vertex_index ORDER BY vertex_index) AS targets, list(n ORDER BY vertex_index) AS weights
    FROM edges JOIN numbered ON vid = dst
    GROUP BY src
)
SELECT vid, vertex_index,
       coalesce(sum(len(targets)) OVER earlier, 0)::BIGINT AS edge_offset,
       coalesce(targets, []) AS targets, coalesce(weights, []) AS weights
FROM numbered LEFT JOIN lists USING (vid)
WINDOW earlier AS (ORDER BY vertex_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
