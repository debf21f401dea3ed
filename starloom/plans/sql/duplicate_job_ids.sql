SELECT job_id, count(*) AS count FROM job_postings GROUP BY job_id HAVING count(*) > 1
