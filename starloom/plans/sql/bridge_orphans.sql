SELECT (SELECT count(*) FROM bridge
        WHERE skill_key IS NULL OR skill_key NOT IN (SELECT skill_key FROM skills_dim)) AS orphan_skill,
       (SELECT count(*) FROM bridge
        WHERE job_key IS NULL OR job_key NOT IN (SELECT job_key FROM fact)) AS orphan_job
