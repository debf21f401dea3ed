WITH events AS (
    SELECT company_id, TIMESTAMP '1900-01-01 00:00:00' AS ts, false AS del,
           coalesce(name, 'Unknown') AS n, coalesce(link, 'Unknown') AS l,
           coalesce(link_google, 'Unknown') AS g, coalesce(thumbnail, 'Unknown') AS t
    FROM companies
    UNION ALL
    SELECT DISTINCT company_id, updated_at, is_deleted, coalesce(name, 'Unknown'), coalesce(link, 'Unknown'),
           coalesce(link_google, 'Unknown'), coalesce(thumbnail, 'Unknown')
    FROM company_updates
), marked AS (
    SELECT *, lag(del) OVER w AS pdel, lag(n) OVER w AS pn, lag(l) OVER w AS pl, lag(g) OVER w AS pg,
           lag(t) OVER w AS pt
    FROM events
    WINDOW w AS (PARTITION BY company_id ORDER BY ts)
), bounds AS (
    SELECT * FROM marked
    WHERE del OR pdel IS NULL OR pdel OR pn <> n OR pl <> l OR pg <> g OR pt <> t
), versions AS (
    SELECT *, lead(ts) OVER (PARTITION BY company_id ORDER BY ts) AS until FROM bounds
)
SELECT company_id AS company_key,
       CAST(row_number() OVER (PARTITION BY company_id ORDER BY ts) AS INTEGER) AS version,
       n AS company_name, l AS company_link, g AS company_link_google, t AS company_thumbnail,
       ts AS valid_from, until AS valid_to, until IS NULL AS is_current
FROM versions
WHERE NOT del
