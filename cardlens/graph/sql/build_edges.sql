SELECT * FROM edges
