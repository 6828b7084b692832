WITH applied AS (
    SELECT email, arg_max(COLUMNS(* EXCLUDE (sheet_id, row_no, email)), (sheet_id, row_no))
    FROM record_properties GROUP BY email
)
SELECT email, if(contact_id IS NULL, 'created', 'updated') AS action, contact_id,
    coalesce(a.firstname, c.firstname) AS firstname,
    coalesce(a.lastname, c.lastname) AS lastname,
    coalesce(a.company, c.company) AS company,
    coalesce(a.phone, c.phone) AS phone,
    coalesce(a.country, c.country) AS country,
    coalesce(a.state, c.state) AS state,
    c.state_region,
    coalesce(a.city, c.city) AS city,
    coalesce(a.address, c.address) AS address,
    a.google_sheet_sync,
    a.google_sheet_sync_date,
    coalesce(a.google_sheet_resource, c.google_sheet_resource) AS google_sheet_resource,
    coalesce(a.google_sheet_source_type, c.google_sheet_source_type) AS google_sheet_source_type,
    coalesce(a.google_sheet_source_file, c.google_sheet_source_file) AS google_sheet_source_file
FROM applied a LEFT JOIN stored_contacts c USING (email)
