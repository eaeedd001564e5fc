SELECT id AS id_a, other AS id_b, CASE WHEN km < 1e-6 THEN 0 ELSE km END AS distance_km
FROM distances
WHERE id < other AND km <= 10
