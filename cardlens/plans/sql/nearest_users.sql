SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(km * 1000), other)::INT AS rank,
       other AS neighbor_id, round(km * 1000)::BIGINT AS distance_m
FROM distances
QUALIFY rank <= 5
