SELECT email, if(contact_id IS NULL, 'created', 'updated') AS action, contact_id, leads,
    coalesce(l.firstname, c.firstname) AS firstname,
    coalesce(l.lastname, c.lastname) AS lastname,
    coalesce(l.company, c.company) AS company,
    coalesce(l.phone, c.phone) AS phone,
    coalesce(l.country, c.country) AS country,
    coalesce(l.state, c.state) AS state,
    coalesce(l.state_region, c.state_region) AS state_region,
    coalesce(l.city, c.city) AS city,
    coalesce(l.address, c.address) AS address
FROM last_properties l LEFT JOIN stored_contacts c USING (email)
