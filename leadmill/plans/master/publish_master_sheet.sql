SELECT c.place + 1 AS row_no, s.* EXCLUDE (lead_id)
FROM stored_rows s JOIN clean_rows c ON c.lead_id = s.lead_id
UNION ALL
SELECT 1, 'email', 'name', 'company', 'phone', 'country', 'state', 'city', 'address', 'date', 'resource',
    'source_type', 'source_file', 'imported_at'
