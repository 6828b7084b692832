SELECT email, contact_id, leads,
    coalesce(f.firstname, c.firstname) AS firstname,
    coalesce(f.lastname, c.lastname) AS lastname,
    coalesce(f.company, c.company) AS company,
    coalesce(f.phone, c.phone) AS phone,
    coalesce(f.country, c.country) AS country,
    coalesce(f.state, c.state) AS state,
    coalesce(f.state_region, c.state_region) AS state_region,
    coalesce(f.city, c.city) AS city,
    coalesce(f.address, c.address) AS address
FROM first_properties f LEFT JOIN stored_contacts c USING (email)
