SELECT r.export_id, r.row_no, r.source_file AS file_name,
    CASE WHEN c.header IS NULL THEN 'no_email_column'
        WHEN c.cell IS NULL THEN 'missing_cell'
        WHEN c.cell IN $MISSING_MARKS THEN 'missing_mark'
        ELSE 'blank_email' END AS reason,
    r.name, r.company, r.phone
FROM read_rows r
LEFT JOIN field_cells c ON c.export_id = r.export_id AND c.row_no = r.row_no AND c.field = 'email'
WHERE r.email = ''
