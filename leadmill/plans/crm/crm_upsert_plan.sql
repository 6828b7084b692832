SELECT lead_id, email, if(contact_id IS NULL AND apply_no = 1, 'create', 'update') AS action, contact_id, apply_no
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY place) AS apply_no FROM clean_rows WHERE email <> '')
LEFT JOIN stored_contacts USING (email)
UNION ALL
SELECT lead_id, email, 'skip', NULL, NULL FROM clean_rows WHERE email = ''
