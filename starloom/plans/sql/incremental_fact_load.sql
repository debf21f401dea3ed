WITH loaded AS (
    SELECT job_id, CAST(strftime(CAST(job_posted_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
           bool_or(ingested_at < TIMESTAMP '2023-10-01 00:00:00') AS initial
    FROM job_postings
    WHERE job_posted_date >= TIMESTAMP '2023-01-01 00:00:00' AND job_posted_date < TIMESTAMP '2024-01-01 00:00:00'
    GROUP BY job_id, date_key
), numbered AS (
    SELECT job_id, date_key, initial,
           row_number() OVER (PARTITION BY initial ORDER BY date_key, job_id) AS rn
    FROM loaded
)
SELECT job_id,
       CASE WHEN initial THEN rn ELSE rn + (SELECT count(*) FROM loaded WHERE initial) END AS job_key,
       date_key,
       CASE WHEN initial THEN 'initial' ELSE 'increment' END AS loaded_in
FROM numbered
