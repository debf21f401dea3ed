SELECT b.skill_key, CAST(f.date_key // 100 AS INTEGER) AS posted_month, count(*) AS postings
FROM repaired_bridge b JOIN repaired f ON f.job_key = b.job_key AND f.original_posting
GROUP BY b.skill_key, f.date_key // 100
