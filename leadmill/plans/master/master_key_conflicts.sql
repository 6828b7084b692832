SELECT email, date, resource, count(*) AS copies, min(lead_id) AS kept_lead_id,
    concat_ws(',',
        if(count(DISTINCT nullif(name, '')) > 1, 'name', NULL),
        if(count(DISTINCT nullif(company, '')) > 1, 'company', NULL),
        if(count(DISTINCT nullif(phone, '')) > 1, 'phone', NULL),
        if(count(DISTINCT nullif(country, '')) > 1, 'country', NULL),
        if(count(DISTINCT nullif(state, '')) > 1, 'state', NULL),
        if(count(DISTINCT nullif(city, '')) > 1, 'city', NULL),
        if(count(DISTINCT nullif(address, '')) > 1, 'address', NULL)) AS conflicts
FROM clean_rows
WHERE email <> ''
GROUP BY email, date, resource
HAVING count(*) > 1
