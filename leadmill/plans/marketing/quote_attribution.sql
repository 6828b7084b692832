SELECT q.lead_id, q.email, q.lead_at AS quoted_at, count(t.lead_id) OVER (PARTITION BY q.lead_id) AS touches,
    t.lead_id AS touch_lead_id, t.resource AS touch_resource,
    date_diff('second', t.lead_at, q.lead_at) AS seconds_before
FROM (FROM distinct_leads WHERE source_type = 'Quotation' AND lead_at IS NOT NULL) q
LEFT JOIN (FROM distinct_leads WHERE source_type IN ('Datasheet', 'Whitepaper')) t
    ON t.email = q.email AND t.lead_at < q.lead_at AND t.lead_at >= q.lead_at - INTERVAL 90 DAYS
QUALIFY row_number() OVER (PARTITION BY q.lead_id ORDER BY t.lead_at DESC, t.lead_id DESC) = 1
