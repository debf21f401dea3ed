SELECT (SELECT count(*) FROM fact) AS facts_before,
       (SELECT count(*) FROM surplus) AS facts_removed,
       (SELECT count(*) FROM repaired) AS facts_after,
       (SELECT count(*) FROM bridge) AS bridge_before,
       (SELECT count(*) FROM bridge WHERE job_key IN (SELECT job_key FROM surplus)) AS bridge_removed,
       (SELECT count(*) FROM repaired_bridge) AS bridge_after,
       (SELECT count(*) FROM repaired WHERE NOT original_posting) AS reposts_flagged
