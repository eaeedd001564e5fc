WITH people AS (
    SELECT id, users.gender, users.current_age AS age, located.latitude, located.longitude
    FROM users LEFT JOIN located USING (id)
), rounded AS (
    SELECT id, level, gender, (floor(age / span) * span)::BIGINT AS age_from,
           (floor(latitude / width) * width)::INT AS lat_from, (floor(longitude / width) * width)::INT AS lon_from
    FROM people, (VALUES (1, 5, 1), (2, 10, 5), (3, 20, 30)) levels(level, span, width)
), fine AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_from, lat_from, lon_from) AS group_size
    FROM rounded WHERE level = 1 QUALIFY group_size >= 5
), middling AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_from, lat_from, lon_from) AS group_size
    FROM rounded ANTI JOIN fine USING (id) WHERE level = 2 QUALIFY group_size >= 5
), coarse AS (
    SELECT *, count(*) OVER (PARTITION BY gender, age_from, lat_from, lon_from) AS group_size
    FROM rounded ANTI JOIN fine USING (id) ANTI JOIN middling USING (id) WHERE level = 3 QUALIFY group_size >= 5
)
SELECT * FROM (SELECT id FROM people) LEFT JOIN (FROM fine UNION ALL FROM middling UNION ALL FROM coarse) USING (id)
