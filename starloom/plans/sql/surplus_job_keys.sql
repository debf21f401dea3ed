SELECT job_key FROM surplus
