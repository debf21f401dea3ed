SELECT job_title_short, count(*) AS count FROM job_postings GROUP BY job_title_short
