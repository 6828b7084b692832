WITH compared AS (
    SELECT email, date, resource, lead_id, (sheet_id, row_no) AS place, l AS old,
        nullif(nullif(r.name, ''), l.name) AS name,
        nullif(nullif(r.company, ''), l.company) AS company,
        nullif(nullif(r.phone, ''), l.phone) AS phone,
        nullif(nullif(r.country, ''), l.country) AS country,
        nullif(nullif(r.state, ''), l.state) AS state,
        nullif(nullif(r.city, ''), l.city) AS city,
        nullif(nullif(r.address, ''), l.address) AS address
    FROM clean_records r LEFT JOIN distinct_leads l USING (email, date, resource)
)
SELECT email, date, resource, if(lead_id IS NULL, 'inserted', 'updated') AS action, lead_id, count(*) AS records,
    coalesce(arg_max(c.name, place), min(old.name), '') AS name,
    coalesce(arg_max(c.company, place), min(old.company), '') AS company,
    coalesce(arg_max(c.phone, place), min(old.phone), '') AS phone,
    coalesce(arg_max(c.country, place), min(old.country), '') AS country,
    coalesce(arg_max(c.state, place), min(old.state), '') AS state,
    coalesce(arg_max(c.city, place), min(old.city), '') AS city,
    coalesce(arg_max(c.address, place), min(old.address), '') AS address,
    greatest(
        count(DISTINCT c.name), count(DISTINCT c.company), count(DISTINCT c.phone), count(DISTINCT c.country),
        count(DISTINCT c.state), count(DISTINCT c.city), count(DISTINCT c.address)
    ) > 1 AS disputed
FROM compared c
WHERE if(lead_id IS NULL, date || resource <> '',
    coalesce(c.name, c.company, c.phone, c.country, c.state, c.city, c.address) IS NOT NULL)
GROUP BY email, date, resource, lead_id
