WITH per_day AS (
    SELECT c.date_posted AS d, count(f.job_key) AS postings
    FROM calendar c LEFT JOIN repaired f ON f.date_key = c.date_posted_key
    WHERE year(c.date_posted) = 2023
    GROUP BY c.date_posted
), judged AS (
    SELECT a.d, any_value(a.postings) AS postings, median(b.postings) AS expected
    FROM per_day a JOIN per_day b ON abs(date_diff('day', a.d, b.d)) IN (7, 14, 21, 28)
    GROUP BY a.d
), marked AS (
    SELECT *, CASE WHEN d IN (DATE '2023-01-01', DATE '2023-12-31') THEN NULL
                   WHEN postings > 1.5 * expected THEN '+' WHEN postings < 0.5 * expected THEN '-' END AS direction
    FROM judged
), numbered AS (
    SELECT *, date_diff('day', DATE '2023-01-01', d) - row_number() OVER (PARTITION BY direction ORDER BY d) AS run
    FROM marked WHERE direction IS NOT NULL
)
SELECT min(d) AS first_date, max(d) AS last_date, direction, CAST(sum(postings) AS BIGINT) AS postings,
       sum(expected) AS expected_postings
FROM numbered GROUP BY direction, run
