SELECT lead_id, property, property_value
FROM (UNPIVOT lead_properties ON COLUMNS(* EXCLUDE (lead_id, place)) INTO NAME property VALUE property_value)
