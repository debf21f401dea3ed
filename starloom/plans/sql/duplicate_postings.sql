SELECT company_id, job_title_short, job_title, job_location, job_via, job_schedule_type, job_work_from_home,
       search_location, job_posted_date, job_no_degree_mention, job_health_insurance, job_country, salary_rate,
       salary_year_avg, salary_hour_avg, count(*) AS count
FROM job_postings
GROUP BY ALL
HAVING count(*) > 1
