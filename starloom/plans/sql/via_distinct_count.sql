SELECT count(DISTINCT job_via) AS count FROM job_postings
