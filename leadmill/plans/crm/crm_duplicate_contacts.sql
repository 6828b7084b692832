WITH clean_contacts AS (
    SELECT contact_id, lower(trim(email, $WHITE_SPACE)) AS email_key,
        row_number() OVER (ORDER BY updated_at DESC, contact_id) AS place,
        nullif(trim(COLUMNS([
            'firstname', 'lastname', 'company', 'phone', 'country', 'state', 'state_region', 'city', 'address'
        ]), $WHITE_SPACE), '')
    FROM crm_contacts
)
SELECT email_key, count(*) AS contacts, min(contact_id) AS survivor_id,
    arg_min(COLUMNS(* EXCLUDE (contact_id, email_key, place)), place)
FROM clean_contacts
WHERE email_key <> ''
GROUP BY email_key
HAVING count(*) > 1
