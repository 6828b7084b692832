SELECT email, contact_id,
    json_merge_patch('{}', to_json(struct_pack(
        l.email, l.firstname, l.lastname, l.company, l.phone, l.country, l.state, l.state_region, l.city, l.address
    )))::VARCHAR AS properties,
    coalesce(contact_id IS NULL
        OR l.firstname <> coalesce(c.firstname, '')
        OR l.lastname <> coalesce(c.lastname, '')
        OR l.company <> coalesce(c.company, '')
        OR l.phone <> coalesce(c.phone, '')
        OR l.country <> coalesce(c.country, '')
        OR l.state <> coalesce(c.state, '')
        OR l.state_region <> coalesce(c.state_region, '')
        OR l.city <> coalesce(c.city, '')
        OR l.address <> coalesce(c.address, ''), false) AS needs_save,
    list_id IS NULL AS needs_list
FROM last_properties l
LEFT JOIN stored_contacts c USING (email)
LEFT JOIN (FROM list_members WHERE list_id = '101') USING (contact_id)
WHERE needs_save OR needs_list
