SELECT company_key, count(*) AS job_count FROM fact GROUP BY company_key
