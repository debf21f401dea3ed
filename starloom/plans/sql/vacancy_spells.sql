-- Postings of one job, each at most 30 days after the one before, are one vacancy.
WITH placed AS (
    SELECT r.job_key, r.job_via_key, c.date_posted, r.company_key, l.job_country, l.job_location,
           lower(trim(regexp_replace(t.job_title, '\s+', ' ', 'g'))) AS title
    FROM repaired r
    JOIN calendar c ON c.date_posted_key = r.date_key
    JOIN title_dim t USING (job_title_key)
    JOIN location_dim l USING (location_key)
),
stepped AS (
    SELECT *, date_posted - lag(date_posted) OVER job > 30 AS starts
    FROM placed
    WINDOW job AS (PARTITION BY company_key, job_country, job_location, title ORDER BY date_posted, job_key)
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (
        PARTITION BY company_key, job_country, job_location, title ORDER BY date_posted, job_key) AS spell
    FROM stepped
)
SELECT min(job_key) AS vacancy_key, company_key, count(*) AS postings, count(DISTINCT job_via_key) AS boards,
       min(date_posted) AS first_date, max(date_posted) AS last_date
FROM numbered
GROUP BY company_key, job_country, job_location, title, spell
