WITH taken AS (
    SELECT *, count(*) OVER (PARTITION BY resource) AS contacts
    FROM (SELECT DISTINCT email, resource FROM distinct_leads WHERE resource <> '')
)
SELECT a.resource AS resource_a, b.resource AS resource_b, count(*) AS shared,
    a.contacts AS contacts_a, b.contacts AS contacts_b,
    count(*) * (SELECT count(DISTINCT email) FROM taken) / (a.contacts * b.contacts) AS lift
FROM taken a JOIN taken b ON a.email = b.email AND a.resource < b.resource
GROUP BY a.resource, b.resource, a.contacts, b.contacts
HAVING count(*) >= 3
