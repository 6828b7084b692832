WITH compared AS (
    SELECT account_id, coalesce(strftime(lead_at, '%Y-%m'), 'undated') AS lead_month,
        EXISTS (FROM clean_rows m WHERE m.email = k.email AND m.date = k.date AND m.resource = k.resource) AS exactly,
        EXISTS (FROM clean_rows m
            WHERE lower(m.email) = lower(k.email) AND m.resource = k.resource AND m.lead_at::DATE = k.lead_at::DATE
        ) AS loosely
    FROM (SELECT DISTINCT account_id, email, date, resource, lead_at FROM staged_leads) k
)
SELECT account_id, lead_month, count(*) AS exported, count(*) FILTER (exactly) AS "stored",
    count(*) FILTER (NOT exactly AND loosely) AS respelt, count(*) FILTER (NOT exactly AND NOT loosely) AS missing
FROM compared
GROUP BY ALL
