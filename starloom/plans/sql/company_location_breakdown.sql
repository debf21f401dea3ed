SELECT l.job_country, count(*) AS job_count
FROM fact f JOIN location_dim l ON l.location_key = f.location_key
WHERE f.company_key = 7
GROUP BY l.job_country
