SELECT * FROM company_dim
