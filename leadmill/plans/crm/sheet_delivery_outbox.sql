WITH applied AS (
    SELECT email, count(*) AS records, arg_max(COLUMNS(* EXCLUDE (sheet_id, row_no, email)), (sheet_id, row_no))
    FROM record_properties GROUP BY email
)
SELECT email, if(contact_id IS NULL, 'create', 'update') AS action, contact_id, a.* EXCLUDE (email),
    json_merge_patch('{}', to_json({properties: struct_pack(
        a.email, a.firstname, a.lastname, a.company, a.phone, a.country, a.state, a.city, a.address,
        a.google_sheet_sync, a.google_sheet_sync_date,
        a.google_sheet_resource, a.google_sheet_source_type, a.google_sheet_source_file
    )}))::VARCHAR AS payload
FROM applied a LEFT JOIN stored_contacts USING (email)
