SELECT count(*) AS job_count, min(c.date_posted) AS min_date, max(c.date_posted) AS max_date,
       CAST(max(c.date_posted) - min(c.date_posted) AS INTEGER) AS date_range,
       company_key, job_title_key, location_key, job_via_key, job_profile_key, salary_year_avg, salary_hour_avg
FROM fact f JOIN calendar c ON c.date_posted_key = f.date_key
GROUP BY company_key, job_title_key, location_key, job_via_key, job_profile_key, salary_year_avg, salary_hour_avg
HAVING count(*) > 1
