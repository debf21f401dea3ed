SELECT count(*) AS total_jobs,
       count(salary_year_avg) AS jobs_with_year_salary,
       CAST(CAST((count(salary_year_avg) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(10, 2)) AS pct_jobs_with_year_salary,
       count(salary_hour_avg) AS jobs_with_hour_salary,
       CAST(CAST((count(salary_hour_avg) * 20000 + count(*)) // (2 * count(*)) AS DECIMAL(18, 0)) * 0.01
            AS DECIMAL(10, 2)) AS pct_jobs_with_hour_salary
FROM repaired
