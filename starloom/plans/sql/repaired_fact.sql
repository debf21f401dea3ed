SELECT job_key, job_id, company_key, job_title_key, location_key, job_profile_key, job_via_key, date_key,
       salary_year_avg, salary_hour_avg
FROM repaired
