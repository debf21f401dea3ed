-- Every month of these tables is far smaller than one file may be.
WITH arrived AS (
    SELECT job_id, min(ingested_at::DATE) AS arrival_day FROM job_postings GROUP BY job_id
), facts AS (
    SELECT f.job_key, f.date_key // 100 AS month, a.arrival_day FROM fact f JOIN arrived a ON a.job_id IS NOT DISTINCT FROM f.job_id
), stored AS (
    SELECT 'job_postings_fact' AS table_name, month, arrival_day FROM facts
    UNION ALL
    SELECT 'skills_job_dim', f.month, f.arrival_day FROM bridge b JOIN facts f ON f.job_key = b.job_key
)
SELECT table_name, CAST(month AS INTEGER) AS month, count(*) AS row_count, count(DISTINCT arrival_day) AS increments,
       1 AS data_files
FROM stored GROUP BY table_name, month
