SELECT * FROM profile_dim
