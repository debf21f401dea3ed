WITH loaded AS (
    SELECT DISTINCT p.job_id, p.company_id AS company_key, t.job_title_key, l.location_key, pr.job_profile_key,
           v.job_via_key, CAST(strftime(CAST(p.job_posted_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
           p.salary_year_avg, p.salary_hour_avg
    FROM job_postings p
    LEFT JOIN title_dim t ON t.job_title = coalesce(p.job_title, 'Unknown')
                         AND t.job_title_short = coalesce(p.job_title_short, 'Unknown')
    LEFT JOIN location_dim l ON l.job_country = coalesce(p.job_country, 'Unknown')
                            AND l.job_location = coalesce(p.job_location, 'Unknown')
                            AND l.search_location = coalesce(p.search_location, 'Unknown')
    LEFT JOIN profile_dim pr ON pr.salary_rate = coalesce(p.salary_rate, 'Unknown')
                            AND pr.work_from_home_flag = coalesce(p.job_work_from_home, false)
                            AND pr.health_insurance_flag = coalesce(p.job_health_insurance, false)
                            AND pr.no_degree_mention_flag = coalesce(p.job_no_degree_mention, false)
                            AND pr.job_schedule_type = coalesce(p.job_schedule_type, 'Unknown')
    LEFT JOIN via_dim v ON v.job_via = coalesce(p.job_via, 'Unknown')
    WHERE p.job_posted_date >= TIMESTAMP '2023-01-01 00:00:00' AND p.job_posted_date <= TIMESTAMP '2023-12-31 00:00:00'
)
SELECT row_number() OVER (ORDER BY date_key, job_id) AS job_key, job_id, company_key, job_title_key,
       location_key, job_profile_key, job_via_key, date_key, salary_year_avg, salary_hour_avg
FROM loaded
