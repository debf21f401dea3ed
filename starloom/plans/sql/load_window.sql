SELECT * FROM job_postings
WHERE job_posted_date >= TIMESTAMP '2023-01-01 00:00:00' AND job_posted_date < TIMESTAMP '2024-01-01 00:00:00'
