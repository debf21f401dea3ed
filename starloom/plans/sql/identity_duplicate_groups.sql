SELECT count(*) AS job_count, company_key, job_title_key, location_key, job_via_key, job_profile_key,
       salary_year_avg, salary_hour_avg
FROM fact
GROUP BY company_key, job_title_key, location_key, job_via_key, job_profile_key, salary_year_avg, salary_hour_avg
HAVING count(*) > 1
