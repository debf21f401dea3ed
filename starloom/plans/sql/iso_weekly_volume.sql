SELECT c.date_posted_year_calendar_week AS year_calendar_week, count(*) AS count
FROM repaired f JOIN calendar c ON c.date_posted_key = f.date_key
GROUP BY c.date_posted_year_calendar_week
