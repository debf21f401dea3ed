SELECT v.job_via, count(*) AS loaded, count(s.job_key) AS removed
FROM fact f
JOIN via_dim v ON v.job_via_key = f.job_via_key
LEFT JOIN surplus s ON s.job_key = f.job_key
GROUP BY v.job_via
