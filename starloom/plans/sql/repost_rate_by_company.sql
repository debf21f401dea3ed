SELECT f.company_key, c.company_name, count(*) AS postings,
       count(*) FILTER (WHERE NOT f.original_posting) AS reposts
FROM repaired f LEFT JOIN company_dim c ON c.company_key = f.company_key
GROUP BY f.company_key, c.company_name
