SELECT * FROM via_dim
