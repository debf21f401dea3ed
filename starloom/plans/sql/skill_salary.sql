SELECT s.skill_key, s.skill_name, count(*) AS paid_postings,
       quantile_cont(CAST(f.salary_year_avg AS DOUBLE), 0.5) AS median_salary_year
FROM repaired_bridge b
JOIN repaired f ON f.job_key = b.job_key AND f.original_posting AND f.salary_year_avg IS NOT NULL
JOIN skills_dim s ON s.skill_key = b.skill_key
GROUP BY s.skill_key, s.skill_name
