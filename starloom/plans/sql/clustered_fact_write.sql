SELECT CAST(date_key // 100 AS INTEGER) AS posted_month, count(*) AS fact_rows, min(job_key) AS min_job_key,
       max(job_key) AS max_job_key
FROM fact
GROUP BY date_key // 100
