WITH synced AS (
    SELECT contact_id, email,
        CASE WHEN contact_id IS NULL THEN 'created' WHEN google_sheet_sync = 'true' THEN 'refreshed' ELSE 'joined' END
            AS membership
    FROM (SELECT DISTINCT email FROM clean_records) LEFT JOIN stored_contacts USING (email)
)
SELECT * FROM synced
UNION ALL
SELECT contact_id, email, 'not_in_sheet' FROM crm_contacts ANTI JOIN synced USING (contact_id)
WHERE google_sheet_sync = 'true'
