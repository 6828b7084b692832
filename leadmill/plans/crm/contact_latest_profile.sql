SELECT f.* EXCLUDE (leads),
    if(f.firstname <> l.firstname, 1, 0)
    + if(f.lastname <> l.lastname, 1, 0)
    + if(f.company <> l.company, 1, 0)
    + if(f.phone <> l.phone, 1, 0)
    + if(f.country <> l.country, 1, 0)
    + if(f.state <> l.state, 1, 0)
    + if(f.state_region <> l.state_region, 1, 0)
    + if(f.city <> l.city, 1, 0)
    + if(f.address <> l.address, 1, 0) AS stale_properties
FROM first_properties f JOIN last_properties l ON l.email = f.email
