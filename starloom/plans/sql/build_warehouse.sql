SELECT 'posted_date_dim' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'company_dim', count(*) FROM company_dim
UNION ALL SELECT 'skills_dim', count(*) FROM skills_dim
UNION ALL SELECT 'job_title_dim', count(*) FROM title_dim
UNION ALL SELECT 'location_dim', count(*) FROM location_dim
UNION ALL SELECT 'job_profile_dim', count(*) FROM profile_dim
UNION ALL SELECT 'job_via_dim', count(*) FROM via_dim
UNION ALL SELECT 'job_postings_fact', count(*) FROM fact
UNION ALL SELECT 'skills_job_dim', count(*) FROM bridge
