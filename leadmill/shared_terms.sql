accepted_headers(field, header, preference) AS (
    VALUES ('email', 'User Email', 1), ('email', 'email', 2),
        ('name', 'User Name', 1), ('name', 'name', 2),
        ('company', 'User Company', 1), ('company', 'company', 2),
        ('phone', 'User Telephone', 1), ('phone', 'telephone', 2), ('phone', 'phone', 3),
        ('country', 'User Country', 1), ('country', 'country', 2),
        ('state', 'User State', 1), ('state', 'state', 2),
        ('city', 'User City', 1), ('city', 'city', 2),
        ('address', 'User Address', 1), ('address', 'address', 2),
        ('date', 'Downloaded On', 1), ('date', 'downloaded_on', 2),
        ('resource', 'Part Number', 1), ('resource', 'White Paper Title', 2), ('resource', 'Product Url', 3)
),
-- Each export row once, with the source type of its file.
landed_rows AS (
    SELECT * EXCLUDE (stem),
        CASE WHEN contains(stem, 'datasheet') OR contains(stem, 'data_sheet') THEN 'Datasheet'
            WHEN contains(stem, 'whitepaper') THEN 'Whitepaper'
            WHEN contains(stem, 'quotation') THEN 'Quotation'
            WHEN contains(stem, 'inquiry') OR contains(stem, 'contact') THEN 'Contact Inquiry'
            ELSE 'Other' END AS source_type
    FROM (SELECT DISTINCT *, lower(regexp_replace(file_name, '\.[^.]*\z', '')) AS stem FROM export_rows)
),
-- Per export row and field, the header that supplies it and the cell under that header.
field_cells AS (
    SELECT r.export_id, r.row_no, a.field, a.header, r.cells[list_position(r.header, a.header)] AS cell
    FROM landed_rows r JOIN accepted_headers a ON list_contains(r.header, a.header)
    QUALIFY row_number() OVER (PARTITION BY r.export_id, r.row_no, a.field ORDER BY a.preference) = 1
),
field_values AS (
    SELECT export_id, row_no, field, if(header = 'Product Url', string_split(text, '/')[-1], text) AS text
    FROM (SELECT *, if(cell IN $MISSING_MARKS, '', trim(cell, $WHITE_SPACE)) AS text FROM field_cells)
),
read_rows AS (
    SELECT export_id, row_no, account_id, fetched_at,
        coalesce(max(text) FILTER (field = 'email'), '') AS email,
        coalesce(max(text) FILTER (field = 'name'), '') AS name,
        coalesce(max(text) FILTER (field = 'company'), '') AS company,
        coalesce(max(text) FILTER (field = 'phone'), '') AS phone,
        coalesce(max(text) FILTER (field = 'country'), '') AS country,
        coalesce(max(text) FILTER (field = 'state'), '') AS state,
        coalesce(max(text) FILTER (field = 'city'), '') AS city,
        coalesce(max(text) FILTER (field = 'address'), '') AS address,
        coalesce(max(text) FILTER (field = 'date'), '') AS date,
        coalesce(max(text) FILTER (field = 'resource'), '') AS resource,
        source_type, file_name AS source_file
    FROM landed_rows LEFT JOIN field_values USING (export_id, row_no)
    GROUP BY export_id, row_no, account_id, fetched_at, source_type, file_name
),
-- The export rows with an email. Their turn counts the deliveries of a key in fetch order.
staged_leads AS (
    SELECT *, time_of(date) AS lead_at,
        row_number() OVER (PARTITION BY email, date, resource ORDER BY fetched_at, export_id, row_no) AS turn
    FROM read_rows
    WHERE email <> ''
),
stored_rows AS (
    SELECT lead_id, coalesce(COLUMNS(* EXCLUDE (lead_id)), '') FROM master_leads
),
trimmed_rows AS (
    SELECT lead_id, trim(COLUMNS(* EXCLUDE (lead_id)), $WHITE_SPACE) FROM stored_rows
),
-- All rows of the master with clean values, their times and their place in master order.
clean_rows AS (
    SELECT t.*, time_of(t.date) AS lead_at, time_of(t.imported_at) AS import_time,
        row_number() OVER (ORDER BY time_of(t.date) DESC NULLS LAST, s.email, s.resource, s.date, s.lead_id) AS place
    FROM trimmed_rows t JOIN stored_rows s ON s.lead_id = t.lead_id
),
distinct_leads AS (
    SELECT * FROM clean_rows
    WHERE email <> ''
    QUALIFY row_number() OVER (PARTITION BY email, date, resource ORDER BY lead_id) = 1
),
-- The contact properties of each master row with an email; null where it gives none.
lead_properties AS (
    SELECT lead_id, place, email, nullif(words[1], '') AS firstname,
        nullif(array_to_string(words[2:], ' '), '') AS lastname,
        nullif(company, '') AS company, nullif(phone, '') AS phone, nullif(country, '') AS country,
        if(r.state IN $US_STATES, r.state, NULL) AS state,
        if(r.state IN $US_STATES, NULL, nullif(r.state, '')) AS state_region,
        nullif(city, '') AS city, nullif(address, '') AS address
    FROM (SELECT *, string_split_regex(name, '[' || $WHITE_SPACE || ']+') AS words FROM clean_rows) r
    WHERE email <> ''
),
-- Per email, each property's first and last value in master order.
first_properties AS (
    SELECT email, count(*) AS leads, arg_min(COLUMNS(* EXCLUDE (lead_id, place, email)), place)
    FROM lead_properties GROUP BY email
),
last_properties AS (
    SELECT email, count(*) AS leads, arg_max(COLUMNS(* EXCLUDE (lead_id, place, email)), place)
    FROM lead_properties GROUP BY email
),
stored_contacts AS (
    SELECT * FROM crm_contacts QUALIFY row_number() OVER (PARTITION BY email ORDER BY contact_id) = 1
),
sheet_columns AS (
    SELECT sheet_id, lower(trim(cells[col_no], $WHITE_SPACE)) AS field, max(col_no) AS col_no
    FROM (SELECT *, unnest(range(1, 14)) AS col_no FROM sheet_rows WHERE row_no = 1)
    GROUP BY ALL
),
sheet_records AS (
    SELECT sheet_id, row_no,
        coalesce(max(cells[col_no]) FILTER (field = 'email'), '') AS email,
        coalesce(max(cells[col_no]) FILTER (field = 'name'), '') AS name,
        coalesce(max(cells[col_no]) FILTER (field = 'company'), '') AS company,
        coalesce(max(cells[col_no]) FILTER (field = 'phone'), '') AS phone,
        coalesce(max(cells[col_no]) FILTER (field = 'country'), '') AS country,
        coalesce(max(cells[col_no]) FILTER (field = 'state'), '') AS state,
        coalesce(max(cells[col_no]) FILTER (field = 'city'), '') AS city,
        coalesce(max(cells[col_no]) FILTER (field = 'address'), '') AS address,
        coalesce(max(cells[col_no]) FILTER (field = 'date'), '') AS date,
        coalesce(max(cells[col_no]) FILTER (field = 'resource'), '') AS resource,
        coalesce(max(cells[col_no]) FILTER (field = 'source_type'), '') AS source_type,
        coalesce(max(cells[col_no]) FILTER (field = 'source_file'), '') AS source_file,
        coalesce(max(cells[col_no]) FILTER (field = 'imported_at'), '') AS imported_at
    FROM sheet_rows LEFT JOIN sheet_columns USING (sheet_id)
    WHERE row_no > 1
    GROUP BY sheet_id, row_no
),
clean_records AS (
    SELECT *
    FROM (SELECT sheet_id, row_no, trim(COLUMNS(* EXCLUDE (sheet_id, row_no)), $WHITE_SPACE) FROM sheet_records)
    WHERE email <> ''
),
-- The contact properties of each sheet record with an email; null where it gives none.
record_properties AS (
    SELECT sheet_id, row_no, email, nullif(words[1], '') AS firstname,
        nullif(array_to_string(words[2:], ' '), '') AS lastname,
        nullif(company, '') AS company, nullif(phone, '') AS phone, nullif(country, '') AS country,
        nullif(state, '') AS state, nullif(city, '') AS city, nullif(address, '') AS address,
        'true' AS google_sheet_sync, '2026-01-01T09:00:00' AS google_sheet_sync_date,
        nullif(resource, '') AS google_sheet_resource, nullif(source_type, '') AS google_sheet_source_type,
        nullif(source_file, '') AS google_sheet_source_file
    FROM (SELECT *, string_split_regex(name, '[' || $WHITE_SPACE || ']+') AS words FROM clean_records)
),
logged_calls AS (
    SELECT DISTINCT *,
        coalesce(if(operation = 'list_add', http_status IN (200, 204), http_status BETWEEN 200 AND 299), false) AS ok
    FROM crm_calls
)
