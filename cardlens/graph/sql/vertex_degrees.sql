SELECT vid,
       (SELECT count(*) FROM edges WHERE dst = vid) AS in_degree,
       (SELECT count(*) FROM edges WHERE src = vid) AS out_degree
FROM vertices
