SELECT count(*) FILTER (WHERE date_key = 19000101) AS count FROM repaired
