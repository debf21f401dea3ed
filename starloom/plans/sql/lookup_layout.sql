WITH lookups AS (
    SELECT 'job_postings_fact' AS table_name, column_name, CAST(key AS BIGINT) AS key
    FROM (SELECT company_key, job_title_key, location_key, job_profile_key, job_via_key,
                 CAST(date_key AS BIGINT) AS date_key FROM repaired)
    UNPIVOT (key FOR column_name IN (company_key, job_title_key, location_key, job_profile_key, job_via_key, date_key))
    UNION ALL
    SELECT 'skills_job_dim', column_name, CAST(key AS BIGINT)
    FROM (SELECT skill_key, job_key FROM repaired_bridge) UNPIVOT (key FOR column_name IN (skill_key, job_key))
), sizes AS (
    SELECT table_name, column_name, key, count(*) AS n FROM lookups GROUP BY ALL
)
SELECT table_name, column_name, count(*) AS members, CAST(sum(n) AS BIGINT) AS row_count, max(n) AS largest_lookup
FROM sizes GROUP BY table_name, column_name
