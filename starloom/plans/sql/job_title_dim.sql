SELECT * FROM title_dim
