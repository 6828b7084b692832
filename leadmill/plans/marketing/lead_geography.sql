SELECT country, state,
    CASE WHEN state IN $US_STATES THEN 'state' WHEN state = '' THEN 'none' ELSE 'state_region' END AS crm_field,
    count(*) AS leads, count(DISTINCT email) AS contacts,
    count(*) / sum(count(*)) OVER (PARTITION BY country) AS country_share
FROM distinct_leads
GROUP BY country, state
