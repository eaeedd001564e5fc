WITH cells AS (
    SELECT 'user_data' AS table_name, * FROM (
        UNPIVOT (
            SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
            FROM (SELECT * REPLACE (latitude + 0.0 AS latitude, longitude + 0.0 AS longitude) FROM user_data)
        ) ON COLUMNS(*) INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'card_data', * FROM (
        UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM card_data) ON COLUMNS(*))
    UNION ALL
    SELECT 'transactions_data', * FROM (
        UNPIVOT (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} FROM transactions_data) ON COLUMNS(*))
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (WHERE text IS NULL), 0)::BIGINT AS n_null,
       count(text) AS n_distinct,
       coalesce(max(n) FILTER (WHERE text IS NOT NULL), 0) AS top_count,
       max(length(text)) FILTER (WHERE kind = 'VARCHAR')::INT AS max_length
FROM (SELECT table_name, column_name, cell.kind AS kind, cell.text AS text, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
