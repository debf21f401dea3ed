SELECT max(job_posted_date) AS max_date, min(job_posted_date) AS min_date FROM job_postings
