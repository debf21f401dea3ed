SELECT count(*) AS row_count, 'posted_date_dim' AS table_name FROM calendar
UNION ALL SELECT count(*), 'company_dim' FROM company_dim
UNION ALL SELECT count(*), 'skills_dim' FROM skills_dim
UNION ALL SELECT count(*), 'job_title_dim' FROM title_dim
UNION ALL SELECT count(*), 'location_dim' FROM location_dim
UNION ALL SELECT count(*), 'job_profile_dim' FROM profile_dim
UNION ALL SELECT count(*), 'job_via_dim' FROM via_dim
UNION ALL SELECT count(*), 'job_postings_fact' FROM fact
UNION ALL SELECT count(*), 'skills_job_dim' FROM bridge
