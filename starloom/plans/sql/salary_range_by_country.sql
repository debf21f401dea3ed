SELECT l.job_country,
       CAST(round(min(salary_year_avg)) AS INTEGER) AS min_year_salary,
       CAST(round(max(salary_year_avg)) AS INTEGER) AS max_year_salary,
       CAST(round_even(quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.5), 0) AS INTEGER) AS median_year_salary,
       min(salary_hour_avg) AS min_hour_salary,
       max(salary_hour_avg) AS max_hour_salary,
       count(*) AS job_postings,
       CAST(round(max(salary_year_avg) - min(salary_year_avg)) AS INTEGER) AS range_year_salary,
       CAST(round_even(quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.95)
                       - quantile_cont(CAST(salary_year_avg AS DOUBLE), 0.05), 0) AS INTEGER)
           AS range_year_salary_05_95_pct
FROM repaired f JOIN location_dim l ON l.location_key = f.location_key
GROUP BY l.job_country
HAVING count(salary_year_avg) > 0
