WITH changes AS (SELECT DISTINCT * FROM company_updates),
latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY company_id ORDER BY updated_at DESC) AS rn FROM changes) t
    WHERE rn = 1
)
SELECT coalesce(l.company_id, c.company_id) AS company_id,
       CASE WHEN l.company_id IS NULL THEN c.name ELSE l.name END AS name,
       CASE WHEN l.company_id IS NULL THEN c.link ELSE l.link END AS link,
       CASE WHEN l.company_id IS NULL THEN c.link_google ELSE l.link_google END AS link_google,
       CASE WHEN l.company_id IS NULL THEN c.thumbnail ELSE l.thumbnail END AS thumbnail,
       l.updated_at
FROM companies c FULL OUTER JOIN latest l ON l.company_id = c.company_id
WHERE NOT coalesce(l.is_deleted, false)
