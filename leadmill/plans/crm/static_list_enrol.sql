WITH members AS (SELECT * FROM list_members WHERE list_id = '101'),
synced AS (SELECT contact_id FROM stored_contacts SEMI JOIN lead_properties USING (email))
SELECT coalesce(m.contact_id, s.contact_id) AS contact_id,
    CASE WHEN m.contact_id IS NULL THEN 'added' WHEN s.contact_id IS NULL THEN 'kept' ELSE 'confirmed' END
        AS membership,
    if(m.contact_id IS NULL, TIMESTAMP '2026-01-01 09:00:00', m.added_at) AS added_at
FROM members m FULL JOIN synced s ON s.contact_id = m.contact_id
