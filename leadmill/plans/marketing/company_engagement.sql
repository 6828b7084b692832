WITH domain_leads AS (
    SELECT *, lower(split_part(email, '@', 2)) AS domain
    FROM distinct_leads
    WHERE regexp_full_match(email, '[^@]+@[^@]+') AND NOT regexp_matches(email, '[' || $WHITE_SPACE || ']')
)
SELECT domain, count(*) AS leads, count(*) FILTER (source_type = 'Quotation') AS quotations,
    count(DISTINCT lower(email)) AS contacts,
    first(company ORDER BY mentions DESC, company) FILTER (company <> '') AS company, max(lead_at) AS last_lead_at
FROM (SELECT *, count(*) OVER (PARTITION BY domain, company) AS mentions FROM domain_leads)
GROUP BY domain
