WITH creations AS (
    SELECT sheet_id, row_no FROM clean_records ANTI JOIN crm_contacts USING (email)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY sheet_id, row_no) = 1
),
outcomes AS (
    SELECT r.sheet_id,
        CASE WHEN r.email = '' THEN 'skipped'
            WHEN trim(r.email, $WHITE_SPACE) = '' THEN 'error'
            WHEN c.row_no IS NOT NULL THEN 'created'
            ELSE 'updated' END AS outcome
    FROM sheet_records r LEFT JOIN creations c ON c.sheet_id = r.sheet_id AND c.row_no = r.row_no
)
SELECT sheet_id, count(outcome) AS records,
    count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'error') AS errors,
    count(*) FILTER (outcome = 'created') AS created, count(*) FILTER (outcome = 'updated') AS updated
FROM (SELECT DISTINCT sheet_id FROM sheet_rows) LEFT JOIN outcomes USING (sheet_id)
GROUP BY sheet_id
