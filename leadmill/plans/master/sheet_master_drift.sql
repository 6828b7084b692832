SELECT * FROM (
    SELECT sheet_id, row_no, email, if(lead_id IS NULL, 'added', 'edited') AS drift, lead_id,
        concat_ws(',',
            if(r.name <> '' AND r.name <> l.name, 'name', NULL),
            if(r.company <> '' AND r.company <> l.company, 'company', NULL),
            if(r.phone <> '' AND r.phone <> l.phone, 'phone', NULL),
            if(r.country <> '' AND r.country <> l.country, 'country', NULL),
            if(r.state <> '' AND r.state <> l.state, 'state', NULL),
            if(r.city <> '' AND r.city <> l.city, 'city', NULL),
            if(r.address <> '' AND r.address <> l.address, 'address', NULL)) AS fields
    FROM clean_records r LEFT JOIN distinct_leads l USING (email, date, resource)
)
WHERE drift = 'added' OR fields <> ''
