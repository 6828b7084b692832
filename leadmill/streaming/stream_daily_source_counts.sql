SELECT coalesce(strftime(lead_at, '%Y-%m-%d'), 'undated') AS lead_day, source_type,
    count(DISTINCT (email, date, resource)) AS leads, count(DISTINCT email) AS contacts
FROM staged_leads
GROUP BY ALL
