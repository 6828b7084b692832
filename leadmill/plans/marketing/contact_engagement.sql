SELECT email, count(*) AS leads, count(*) FILTER (source_type = 'Quotation') AS quotations,
    count(DISTINCT nullif(resource, '')) AS resources, count(DISTINCT lead_at::DATE) AS active_days,
    min(lead_at) AS first_at, max(lead_at) AS last_at,
    first(source_type ORDER BY lead_at, lead_id) FILTER (lead_at IS NOT NULL) AS first_source_type, contact_id
FROM distinct_leads LEFT JOIN stored_contacts USING (email)
GROUP BY email, contact_id
