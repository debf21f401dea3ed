SELECT f.job_key, f.job_id, c.company_name, t.job_title, t.job_title_short, l.job_country, l.job_location,
       l.search_location
FROM fact f
JOIN company_dim c ON c.company_key = f.company_key
JOIN title_dim t ON t.job_title_key = f.job_title_key
JOIN location_dim l ON l.location_key = f.location_key
WHERE f.company_key = 7
