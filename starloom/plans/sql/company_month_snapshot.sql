-- Postings per company and month of 2023, from the company's first month on.
WITH first_months AS (SELECT company_key, min(date_key // 100) AS first_month FROM repaired GROUP BY company_key),
months AS (
    SELECT f.company_key, m.month FROM first_months f JOIN range(202301, 202313) m(month) ON m.month >= f.first_month
),
active AS (
    SELECT m.company_key, m.month, count(r.job_key) AS postings,
           count(r.job_key) FILTER (WHERE NOT r.original_posting) AS reposts
    FROM months m LEFT JOIN repaired r ON r.company_key = m.company_key AND r.date_key // 100 = m.month
    GROUP BY m.company_key, m.month
)
SELECT company_key, CAST(month * 100 + 1 AS INTEGER) AS date_key, postings, reposts,
       CAST(sum(postings) OVER past AS BIGINT) AS postings_to_date,
       CAST(month - max(CASE WHEN postings > 0 THEN month END) OVER past AS INTEGER) AS months_silent
FROM active
WINDOW past AS (PARTITION BY company_key ORDER BY month)
