WITH links AS (
    SELECT b.job_key, b.skill_key
    FROM repaired_bridge b JOIN repaired f ON f.job_key = b.job_key AND f.original_posting
)
SELECT a.skill_key AS skill_key_a, b.skill_key AS skill_key_b, count(*) AS postings
FROM links a JOIN links b ON a.job_key = b.job_key AND a.skill_key < b.skill_key
GROUP BY a.skill_key, b.skill_key
