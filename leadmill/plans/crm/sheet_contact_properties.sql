SELECT sheet_id, row_no, property, property_value
FROM (UNPIVOT record_properties ON COLUMNS(* EXCLUDE (sheet_id, row_no)) INTO NAME property VALUE property_value)
