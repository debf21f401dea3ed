WITH per_day AS (
    SELECT c.date_posted, count(f.job_key) AS postings
    FROM calendar c LEFT JOIN repaired f ON f.date_key = c.date_posted_key
    WHERE c.date_posted BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
    GROUP BY c.date_posted
), daily AS (
    SELECT date_posted, postings, postings - lag(postings) OVER (ORDER BY date_posted) AS diff_vs_prv_day
    FROM per_day
)
SELECT CASE WHEN diff_vs_prv_day > 0 THEN '+' ELSE '-' END AS up_down_vs_prv_day, count(*) AS count
FROM daily
WHERE diff_vs_prv_day IS NOT NULL AND abs(diff_vs_prv_day) > 0.5 * postings
  AND date_posted NOT IN (DATE '2023-01-01', DATE '2023-12-31')
GROUP BY 1
