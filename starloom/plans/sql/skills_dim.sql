SELECT * FROM skills_dim
