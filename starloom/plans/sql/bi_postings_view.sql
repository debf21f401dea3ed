-- Repaired postings with their dimension attributes and the sorted names of their skills.
SELECT r.job_key, r.job_id, c.date_posted, co.company_name, t.job_title, t.job_title_short, l.job_country,
       l.job_location, l.search_location, v.job_via, p.salary_rate, p.job_schedule_type, p.work_from_home_flag,
       p.health_insurance_flag, p.no_degree_mention_flag, r.salary_year_avg, r.salary_hour_avg, r.original_posting,
       coalesce(s.skills, []) AS skills
FROM repaired r
JOIN calendar c ON c.date_posted_key = r.date_key
JOIN company_dim co USING (company_key)
JOIN title_dim t USING (job_title_key)
JOIN location_dim l USING (location_key)
JOIN via_dim v USING (job_via_key)
JOIN profile_dim p USING (job_profile_key)
LEFT JOIN (SELECT b.job_key, list(d.skill_name ORDER BY d.skill_name) AS skills
           FROM repaired_bridge b JOIN skills_dim d USING (skill_key) GROUP BY b.job_key) s USING (job_key)
