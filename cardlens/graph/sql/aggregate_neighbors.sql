SELECT v.vid, count(neighbor) AS n_neighbors, sum(net_amount)::DECIMAL(28,2) AS total,
       sum(net_amount)::DOUBLE / count(neighbor) AS mean
FROM vertices v
LEFT JOIN links ON links.vid = v.vid
LEFT JOIN vertex_activity a ON a.vid = neighbor
GROUP BY v.vid
