SELECT salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention, job_schedule_type,
       row_number() OVER (ORDER BY salary_rate NULLS FIRST, job_work_from_home NULLS FIRST,
                          job_health_insurance NULLS FIRST, job_no_degree_mention NULLS FIRST,
                          job_schedule_type NULLS FIRST) AS rn
FROM (SELECT DISTINCT salary_rate, job_work_from_home, job_health_insurance, job_no_degree_mention,
                      job_schedule_type FROM job_postings) t
