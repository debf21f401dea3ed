SELECT * FROM location_dim
