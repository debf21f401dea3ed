SELECT 'job_country' AS "column", count(DISTINCT job_country) AS count FROM job_postings
UNION ALL SELECT 'job_location', count(DISTINCT job_location) FROM job_postings
UNION ALL SELECT 'search_location', count(DISTINCT search_location) FROM job_postings
UNION ALL SELECT 'unique combinations', count(*) FROM (
    SELECT DISTINCT job_country, job_location, search_location FROM job_postings) t
