SELECT email, name, company, phone, country, state, city, address, date, resource, source_type, source_file,
    export_id, row_no, count(*) OVER (PARTITION BY email, date, resource) AS copies
FROM staged_leads
QUALIFY turn = 1
