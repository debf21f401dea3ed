SELECT p.job_id, c.date_posted_key AS date_key
FROM job_postings p
LEFT JOIN calendar c ON c.date_posted = coalesce(CAST(p.job_posted_date AS DATE), DATE '1900-01-01')
