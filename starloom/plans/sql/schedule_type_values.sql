SELECT DISTINCT job_schedule_type FROM job_postings
