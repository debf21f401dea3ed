SELECT 'job_postings_fact' AS table_name, (SELECT count(*) FROM fact) AS "before",
       (SELECT count(*) FROM surplus) AS deleted, (SELECT count(*) FROM repaired) AS "after",
       (SELECT count(*) FROM repaired) = (SELECT count(*) FROM fact) - (SELECT count(*) FROM surplus) AS ok
UNION ALL
SELECT 'skills_job_dim', (SELECT count(*) FROM bridge),
       (SELECT count(*) FROM bridge WHERE job_key IN (SELECT job_key FROM surplus)),
       (SELECT count(*) FROM repaired_bridge),
       (SELECT count(*) FROM repaired_bridge) = (SELECT count(*) FROM bridge)
           - (SELECT count(*) FROM bridge WHERE job_key IN (SELECT job_key FROM surplus))
