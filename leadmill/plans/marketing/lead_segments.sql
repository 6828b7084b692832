SELECT source_type, resource, count(*) AS leads, count(DISTINCT email) AS contacts,
    count(DISTINCT email) FILTER (own_leads > 1) AS repeat_contacts, max(lead_at) AS last_lead_at,
    (rank() OVER (PARTITION BY source_type ORDER BY count(DISTINCT email) DESC))::INTEGER AS type_rank
FROM (SELECT *, count(*) OVER (PARTITION BY source_type, resource, email) AS own_leads FROM distinct_leads)
GROUP BY source_type, resource
