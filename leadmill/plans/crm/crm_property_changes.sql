SELECT contact_id, property, email, old_value, new_value,
    if(coalesce(old_value, '') = '', 'filled', 'overwritten') AS change
FROM (
    SELECT contact_id, email,
        unnest(['firstname', 'lastname', 'company', 'phone', 'country', 'state', 'state_region', 'city', 'address'])
            AS property,
        unnest([c.firstname, c.lastname, c.company, c.phone, c.country, c.state, c.state_region, c.city, c.address])
            AS old_value,
        unnest([l.firstname, l.lastname, l.company, l.phone, l.country, l.state, l.state_region, l.city, l.address])
            AS new_value
    FROM last_properties l JOIN stored_contacts c USING (email)
)
WHERE new_value IS NOT NULL AND new_value IS DISTINCT FROM old_value
