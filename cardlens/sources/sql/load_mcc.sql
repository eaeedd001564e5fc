WITH objects AS (
    SELECT file_path, CASE WHEN json_valid(content) THEN CASE WHEN json_type(content) = 'OBJECT' THEN content END END AS body
    FROM mcc_files
), entries AS (
    SELECT file_path, e.key AS mcc, e.value ->> '$' AS description, e.type FROM objects, json_each(body) e
), verdicts AS (
    SELECT file_path,
           CASE WHEN any_value(body) IS NULL OR bool_or(type <> 'VARCHAR') THEN 'malformed'
                WHEN count(mcc) > count(DISTINCT mcc) THEN 'repeated_code' END AS error
    FROM objects LEFT JOIN entries USING (file_path)
    GROUP BY file_path
)
SELECT file_path, mcc, description, error FROM entries JOIN verdicts USING (file_path) WHERE error IS NULL
UNION ALL
SELECT file_path, NULL, NULL, error FROM verdicts WHERE error IS NOT NULL
