WITH spans AS (
    SELECT CAST(max(c.date_posted) - min(c.date_posted) AS INTEGER) AS date_range
    FROM fact f JOIN calendar c ON c.date_posted_key = f.date_key
    GROUP BY company_key, job_title_key, location_key, job_via_key, job_profile_key, salary_year_avg,
             salary_hour_avg
    HAVING count(*) > 1
)
SELECT CAST(min(date_range) AS INTEGER) AS "min", CAST(max(date_range) AS INTEGER) AS "max",
       CAST(round(avg(date_range)) AS BIGINT) AS "avg",
       quantile_cont(CAST(date_range AS DOUBLE), 0.25) AS iqr_25,
       quantile_cont(CAST(date_range AS DOUBLE), 0.75) AS iqr_75
FROM spans
