SELECT email, date, resource, export_id, row_no, name, company, source_file, fetched_at AS first_fetched_at,
    max(fetched_at) OVER (PARTITION BY email, date, resource) AS last_fetched_at
FROM staged_leads
QUALIFY turn = 1
