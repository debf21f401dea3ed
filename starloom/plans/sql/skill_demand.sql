SELECT s.skill_key, s.skill_name, s.skill_type, count(*) AS postings
FROM repaired_bridge b
JOIN repaired f ON f.job_key = b.job_key AND f.original_posting
JOIN skills_dim s ON s.skill_key = b.skill_key
GROUP BY s.skill_key, s.skill_name, s.skill_type
