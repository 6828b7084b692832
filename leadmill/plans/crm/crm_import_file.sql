SELECT coalesce(arg_min(firstname, place), '') AS first_name,
    coalesce(arg_min(coalesce(lastname, ''), place) FILTER (firstname IS NOT NULL), '') AS last_name,
    email AS email_address, coalesce(arg_min(phone, place), '') AS mobile_phone_number
FROM lead_properties
GROUP BY email
