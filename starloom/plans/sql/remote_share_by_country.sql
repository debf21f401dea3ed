SELECT l.job_country, count(*) AS postings,
       count(*) FILTER (WHERE p.work_from_home_flag) AS remote_postings,
       CAST(CAST((count(*) FILTER (WHERE p.work_from_home_flag) * 20000 + count(*)) // (2 * count(*))
                 AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(10, 2)) AS pct_remote
FROM repaired f
JOIN location_dim l ON l.location_key = f.location_key
JOIN profile_dim p ON p.job_profile_key = f.job_profile_key
WHERE f.original_posting
GROUP BY l.job_country
