WITH per_day AS (
    SELECT c.date_posted, count(f.job_key) AS postings
    FROM calendar c LEFT JOIN repaired f ON f.date_key = c.date_posted_key
    WHERE c.date_posted BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    GROUP BY c.date_posted
)
SELECT date_posted, postings, lag(postings) OVER (ORDER BY date_posted) AS prv_day,
       postings - lag(postings) OVER (ORDER BY date_posted) AS diff_vs_prv_day
FROM per_day
