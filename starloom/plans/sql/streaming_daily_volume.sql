SELECT CAST(job_posted_date AS DATE) AS posted_date,
       count(DISTINCT job_id) FILTER (WHERE ingested_at <= job_posted_date + INTERVAL 7 DAY) AS postings,
       count(DISTINCT job_id) FILTER (WHERE ingested_at > job_posted_date + INTERVAL 7 DAY) AS late_postings
FROM job_postings
WHERE job_posted_date IS NOT NULL
GROUP BY CAST(job_posted_date AS DATE)
