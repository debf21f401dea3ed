WITH per_day AS (
    SELECT c.date_posted, count(f.job_key) AS postings
    FROM calendar c LEFT JOIN repaired f ON f.date_key = c.date_posted_key
    WHERE c.date_posted BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    GROUP BY c.date_posted
), daily AS (
    SELECT date_posted, postings, postings - lag(postings) OVER (ORDER BY date_posted) AS diff_vs_prv_day
    FROM per_day
), anomalous AS (
    SELECT count(*) AS n FROM daily
    WHERE diff_vs_prv_day IS NOT NULL AND abs(diff_vs_prv_day) > 0.5 * postings
      AND date_posted NOT IN (DATE '2023-01-01', DATE '2023-12-31')
), same_day AS (
    SELECT count(*) AS n FROM repaired
    GROUP BY company_key, job_title_key, location_key, job_via_key, job_profile_key, salary_year_avg,
             salary_hour_avg, date_key
    HAVING count(*) > 1
), counts AS (
    SELECT 'posted_date_dim' AS table_name, count(*) AS n, count(*) - count(DISTINCT date_posted_key) AS r FROM calendar
    UNION ALL SELECT 'company_dim', count(*), count(*) - count(DISTINCT company_key) FROM company_dim
    UNION ALL SELECT 'skills_dim', count(*), count(*) - count(DISTINCT skill_key) FROM skills_dim
    UNION ALL SELECT 'job_title_dim', count(*), count(*) - count(DISTINCT job_title_key) FROM title_dim
    UNION ALL SELECT 'location_dim', count(*), count(*) - count(DISTINCT location_key) FROM location_dim
    UNION ALL SELECT 'job_profile_dim', count(*), count(*) - count(DISTINCT job_profile_key) FROM profile_dim
    UNION ALL SELECT 'job_via_dim', count(*), count(*) - count(DISTINCT job_via_key) FROM via_dim
    UNION ALL SELECT 'job_postings_fact', count(*), count(*) - count(DISTINCT job_key) FROM repaired
    UNION ALL SELECT 'skills_job_dim', count(*), count(*) - count(DISTINCT skills_job_key) FROM repaired_bridge
), orphans AS (
    SELECT 'job_postings_fact' AS table_name, 'orphans_company_key' AS "check", count(*) AS n FROM repaired
        WHERE company_key IS NULL OR company_key NOT IN (SELECT company_key FROM company_dim)
    UNION ALL SELECT 'job_postings_fact', 'orphans_job_title_key', count(*) FROM repaired
        WHERE job_title_key IS NULL OR job_title_key NOT IN (SELECT job_title_key FROM title_dim)
    UNION ALL SELECT 'job_postings_fact', 'orphans_location_key', count(*) FROM repaired
        WHERE location_key IS NULL OR location_key NOT IN (SELECT location_key FROM location_dim)
    UNION ALL SELECT 'job_postings_fact', 'orphans_job_profile_key', count(*) FROM repaired
        WHERE job_profile_key IS NULL OR job_profile_key NOT IN (SELECT job_profile_key FROM profile_dim)
    UNION ALL SELECT 'job_postings_fact', 'orphans_job_via_key', count(*) FROM repaired
        WHERE job_via_key IS NULL OR job_via_key NOT IN (SELECT job_via_key FROM via_dim)
    UNION ALL SELECT 'job_postings_fact', 'orphans_date_key', count(*) FROM repaired
        WHERE date_key IS NULL OR date_key NOT IN (SELECT date_posted_key FROM calendar)
    UNION ALL SELECT 'skills_job_dim', 'orphans_skill_key', count(*) FROM repaired_bridge
        WHERE skill_key IS NULL OR skill_key NOT IN (SELECT skill_key FROM skills_dim)
    UNION ALL SELECT 'skills_job_dim', 'orphans_job_key', count(*) FROM repaired_bridge
        WHERE job_key IS NULL OR job_key NOT IN (SELECT job_key FROM repaired)
)
SELECT 'structure' AS family, 'row_count' AS "check", table_name, n AS observed, n > 0 AS passed FROM counts
UNION ALL SELECT 'keys', 'primary_key_repeats', table_name, r, r = 0 FROM counts
UNION ALL SELECT 'relations', "check", table_name, n, n = 0 FROM orphans
UNION ALL SELECT 'duplicates', 'same_day_excess', 'job_postings_fact',
                 CAST(coalesce(sum(n), 0) - count(*) AS BIGINT), coalesce(sum(n), 0) - count(*) = 0 FROM same_day
UNION ALL SELECT 'time', 'unknown_dates', 'job_postings_fact', count(*), count(*) = 0 FROM repaired
    WHERE date_key = 19000101
UNION ALL SELECT 'time', 'anomalous_days', 'job_postings_fact', n, n = 0 FROM anomalous
