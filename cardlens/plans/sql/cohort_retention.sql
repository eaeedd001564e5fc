WITH active AS (
    SELECT *, min(month) OVER (PARTITION BY client_id) AS cohort
    FROM (SELECT DISTINCT client_id, date_trunc('month', ts)::DATE AS month FROM tx WHERE amount > 0 AND ts IS NOT NULL)
), grid AS (
    SELECT cohort, count(DISTINCT client_id) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(month) FROM active))))::INT AS months_since
    FROM active GROUP BY cohort
)
SELECT g.cohort, months_since, cohort_size, count(client_id) AS n_active, count(client_id) / cohort_size AS retention
FROM grid g LEFT JOIN active a ON a.cohort = g.cohort AND date_diff('month', a.cohort, month) = months_since
GROUP BY g.cohort, months_since, cohort_size
