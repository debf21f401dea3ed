SELECT t.job_title_short, count(*) AS paid_postings,
       quantile_cont(CAST(f.salary_year_avg AS DOUBLE), 0.5) AS median_salary_year
FROM repaired f JOIN title_dim t ON t.job_title_key = f.job_title_key
WHERE f.original_posting AND f.salary_year_avg IS NOT NULL
GROUP BY t.job_title_short
