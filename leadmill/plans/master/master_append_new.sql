SELECT email, name, company, phone, country, state, city, address, date, resource, source_type, source_file,
    '2026-01-01 09:00:00' AS imported_at
FROM staged_leads ANTI JOIN stored_rows USING (email, date, resource)
WHERE turn = 1
