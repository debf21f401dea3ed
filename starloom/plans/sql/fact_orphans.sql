SELECT 'company_key' AS foreign_key, count(*) AS orphans FROM fact
    WHERE company_key IS NULL OR company_key NOT IN (SELECT company_key FROM company_dim)
UNION ALL SELECT 'job_title_key', count(*) FROM fact
    WHERE job_title_key IS NULL OR job_title_key NOT IN (SELECT job_title_key FROM title_dim)
UNION ALL SELECT 'location_key', count(*) FROM fact
    WHERE location_key IS NULL OR location_key NOT IN (SELECT location_key FROM location_dim)
UNION ALL SELECT 'job_profile_key', count(*) FROM fact
    WHERE job_profile_key IS NULL OR job_profile_key NOT IN (SELECT job_profile_key FROM profile_dim)
UNION ALL SELECT 'job_via_key', count(*) FROM fact
    WHERE job_via_key IS NULL OR job_via_key NOT IN (SELECT job_via_key FROM via_dim)
UNION ALL SELECT 'date_key', count(*) FROM fact
    WHERE date_key IS NULL OR date_key NOT IN (SELECT date_posted_key FROM calendar)
