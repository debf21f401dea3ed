WITH g AS (
    SELECT count(*) AS n FROM fact
    GROUP BY company_key, job_title_key, location_key, job_via_key, job_profile_key, salary_year_avg,
             salary_hour_avg, date_key
    HAVING count(*) > 1
)
SELECT count(*) AS groups, CAST(coalesce(sum(n), 0) AS BIGINT) AS "rows",
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess
FROM g
