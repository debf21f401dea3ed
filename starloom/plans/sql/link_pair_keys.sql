SELECT job_id, skill_id, row_number() OVER (ORDER BY job_id, skill_id) AS pair_key
FROM (SELECT DISTINCT job_id, skill_id FROM job_skills) t
