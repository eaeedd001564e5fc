SELECT * FROM vertices
