-- The fate of every source posting; the first row of a day's group is kept, the first of an identity is the original.
WITH judged AS (
    SELECT job_id, job_key, first_value(job_id) OVER (same_day ORDER BY job_key) AS kept_job_id,
           first_value(job_id) OVER (identity ORDER BY date_key, job_key) AS original_job_id
    FROM fact
    WINDOW same_day AS (PARTITION BY company_key, job_title_key, location_key, job_via_key, job_profile_key,
                                     salary_year_avg, salary_hour_avg, date_key),
           identity AS (PARTITION BY company_key, job_title_key, location_key, job_via_key, job_profile_key,
                                     salary_year_avg, salary_hour_avg)
),
delivered AS (
    SELECT job_id, count(*) AS deliveries, max(job_posted_date) AS posted FROM job_postings GROUP BY job_id
)
SELECT d.job_id, d.deliveries,
       CASE WHEN d.posted IS NULL THEN 'undated'
            WHEN j.job_key IS NULL THEN 'out_of_range'
            WHEN j.kept_job_id <> d.job_id THEN 'duplicate'
            WHEN j.original_job_id = d.job_id THEN 'original'
            ELSE 'repost' END AS status,
       j.job_key, j.kept_job_id, j.original_job_id
FROM delivered d LEFT JOIN judged j USING (job_id)
