SELECT 'job_postings' AS table_name, '*' AS column_name, 'rows' AS metric, count(*) AS value FROM job_postings
UNION ALL SELECT 'job_postings', 'job_id', 'nulls', count(*) - count(job_id) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_id', 'distinct', count(DISTINCT job_id) FROM job_postings
UNION ALL SELECT 'job_postings', 'company_id', 'nulls', count(*) - count(company_id) FROM job_postings
UNION ALL SELECT 'job_postings', 'company_id', 'distinct', count(DISTINCT company_id) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_title_short', 'nulls', count(*) - count(job_title_short) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_title_short', 'distinct', count(DISTINCT job_title_short) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_title', 'nulls', count(*) - count(job_title) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_title', 'distinct', count(DISTINCT job_title) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_location', 'nulls', count(*) - count(job_location) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_location', 'distinct', count(DISTINCT job_location) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_via', 'nulls', count(*) - count(job_via) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_via', 'distinct', count(DISTINCT job_via) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_schedule_type', 'nulls', count(*) - count(job_schedule_type) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_schedule_type', 'distinct', count(DISTINCT job_schedule_type) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_work_from_home', 'nulls', count(*) - count(job_work_from_home) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_work_from_home', 'distinct', count(DISTINCT job_work_from_home) FROM job_postings
UNION ALL SELECT 'job_postings', 'search_location', 'nulls', count(*) - count(search_location) FROM job_postings
UNION ALL SELECT 'job_postings', 'search_location', 'distinct', count(DISTINCT search_location) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_posted_date', 'nulls', count(*) - count(job_posted_date) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_posted_date', 'distinct', count(DISTINCT job_posted_date) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_no_degree_mention', 'nulls', count(*) - count(job_no_degree_mention) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_no_degree_mention', 'distinct', count(DISTINCT job_no_degree_mention) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_health_insurance', 'nulls', count(*) - count(job_health_insurance) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_health_insurance', 'distinct', count(DISTINCT job_health_insurance) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_country', 'nulls', count(*) - count(job_country) FROM job_postings
UNION ALL SELECT 'job_postings', 'job_country', 'distinct', count(DISTINCT job_country) FROM job_postings
UNION ALL SELECT 'job_postings', 'salary_rate', 'nulls', count(*) - count(salary_rate) FROM job_postings
UNION ALL SELECT 'job_postings', 'salary_rate', 'distinct', count(DISTINCT salary_rate) FROM job_postings
UNION ALL SELECT 'job_postings', 'salary_year_avg', 'nulls', count(*) - count(salary_year_avg) FROM job_postings
UNION ALL SELECT 'job_postings', 'salary_year_avg', 'distinct', count(DISTINCT salary_year_avg) FROM job_postings
UNION ALL SELECT 'job_postings', 'salary_hour_avg', 'nulls', count(*) - count(salary_hour_avg) FROM job_postings
UNION ALL SELECT 'job_postings', 'salary_hour_avg', 'distinct', count(DISTINCT salary_hour_avg) FROM job_postings
UNION ALL SELECT 'job_postings', 'ingested_at', 'nulls', count(*) - count(ingested_at) FROM job_postings
UNION ALL SELECT 'job_postings', 'ingested_at', 'distinct', count(DISTINCT ingested_at) FROM job_postings
UNION ALL SELECT 'companies' AS table_name, '*' AS column_name, 'rows' AS metric, count(*) AS value FROM companies
UNION ALL SELECT 'companies', 'company_id', 'nulls', count(*) - count(company_id) FROM companies
UNION ALL SELECT 'companies', 'company_id', 'distinct', count(DISTINCT company_id) FROM companies
UNION ALL SELECT 'companies', 'name', 'nulls', count(*) - count(name) FROM companies
UNION ALL SELECT 'companies', 'name', 'distinct', count(DISTINCT name) FROM companies
UNION ALL SELECT 'companies', 'link', 'nulls', count(*) - count(link) FROM companies
UNION ALL SELECT 'companies', 'link', 'distinct', count(DISTINCT link) FROM companies
UNION ALL SELECT 'companies', 'link_google', 'nulls', count(*) - count(link_google) FROM companies
UNION ALL SELECT 'companies', 'link_google', 'distinct', count(DISTINCT link_google) FROM companies
UNION ALL SELECT 'companies', 'thumbnail', 'nulls', count(*) - count(thumbnail) FROM companies
UNION ALL SELECT 'companies', 'thumbnail', 'distinct', count(DISTINCT thumbnail) FROM companies
UNION ALL SELECT 'skills' AS table_name, '*' AS column_name, 'rows' AS metric, count(*) AS value FROM skills
UNION ALL SELECT 'skills', 'skill_id', 'nulls', count(*) - count(skill_id) FROM skills
UNION ALL SELECT 'skills', 'skill_id', 'distinct', count(DISTINCT skill_id) FROM skills
UNION ALL SELECT 'skills', 'skills', 'nulls', count(*) - count(skills) FROM skills
UNION ALL SELECT 'skills', 'skills', 'distinct', count(DISTINCT skills) FROM skills
UNION ALL SELECT 'skills', 'type', 'nulls', count(*) - count(type) FROM skills
UNION ALL SELECT 'skills', 'type', 'distinct', count(DISTINCT type) FROM skills
UNION ALL SELECT 'job_skills' AS table_name, '*' AS column_name, 'rows' AS metric, count(*) AS value FROM job_skills
UNION ALL SELECT 'job_skills', 'job_id', 'nulls', count(*) - count(job_id) FROM job_skills
UNION ALL SELECT 'job_skills', 'job_id', 'distinct', count(DISTINCT job_id) FROM job_skills
UNION ALL SELECT 'job_skills', 'skill_id', 'nulls', count(*) - count(skill_id) FROM job_skills
UNION ALL SELECT 'job_skills', 'skill_id', 'distinct', count(DISTINCT skill_id) FROM job_skills
UNION ALL SELECT 'company_updates' AS table_name, '*' AS column_name, 'rows' AS metric, count(*) AS value FROM company_updates
UNION ALL SELECT 'company_updates', 'company_id', 'nulls', count(*) - count(company_id) FROM company_updates
UNION ALL SELECT 'company_updates', 'company_id', 'distinct', count(DISTINCT company_id) FROM company_updates
UNION ALL SELECT 'company_updates', 'name', 'nulls', count(*) - count(name) FROM company_updates
UNION ALL SELECT 'company_updates', 'name', 'distinct', count(DISTINCT name) FROM company_updates
UNION ALL SELECT 'company_updates', 'link', 'nulls', count(*) - count(link) FROM company_updates
UNION ALL SELECT 'company_updates', 'link', 'distinct', count(DISTINCT link) FROM company_updates
UNION ALL SELECT 'company_updates', 'link_google', 'nulls', count(*) - count(link_google) FROM company_updates
UNION ALL SELECT 'company_updates', 'link_google', 'distinct', count(DISTINCT link_google) FROM company_updates
UNION ALL SELECT 'company_updates', 'thumbnail', 'nulls', count(*) - count(thumbnail) FROM company_updates
UNION ALL SELECT 'company_updates', 'thumbnail', 'distinct', count(DISTINCT thumbnail) FROM company_updates
UNION ALL SELECT 'company_updates', 'updated_at', 'nulls', count(*) - count(updated_at) FROM company_updates
UNION ALL SELECT 'company_updates', 'updated_at', 'distinct', count(DISTINCT updated_at) FROM company_updates
UNION ALL SELECT 'company_updates', 'is_deleted', 'nulls', count(*) - count(is_deleted) FROM company_updates
UNION ALL SELECT 'company_updates', 'is_deleted', 'distinct', count(DISTINCT is_deleted) FROM company_updates
UNION ALL SELECT 'job_postings', 'job_id', 'repeated_ids', count(*) FROM (
    SELECT job_id FROM job_postings GROUP BY job_id HAVING count(*) > 1) r
UNION ALL SELECT 'job_postings', '*', 'duplicate_groups', count(*) FROM (
    SELECT count(*) FROM job_postings
    GROUP BY company_id, job_title_short, job_title, job_location, job_via, job_schedule_type, job_work_from_home, search_location, job_posted_date, job_no_degree_mention, job_health_insurance, job_country, salary_rate, salary_year_avg, salary_hour_avg
    HAVING count(*) > 1) d
