SELECT job_key, original_posting FROM repaired
