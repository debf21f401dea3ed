SELECT count(*) AS total_rows,
       count(*) - count(job_title) AS null_job_title,
       count(*) - count(job_title_short) AS null_job_title_short,
       count(*) - count(job_country) AS null_job_country,
       count(*) - count(search_location) AS null_search_location,
       count(*) - count(job_location) AS null_job_location,
       count(*) - count(salary_rate) AS null_salary_rate,
       count(*) - count(job_work_from_home) AS null_job_work_from_home,
       count(*) - count(job_health_insurance) AS null_job_health_insurance,
       count(*) - count(job_no_degree_mention) AS null_job_no_degree_mention,
       count(*) - count(job_schedule_type) AS null_job_schedule_type,
       count(*) - count(job_via) AS null_job_via
FROM job_postings
