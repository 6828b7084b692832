SELECT email, lead_day, resource, export_id, row_no, date, source_type,
    count(*) OVER same_day AS copies, count(DISTINCT date) OVER same_day AS date_texts
FROM (SELECT *, coalesce(strftime(lead_at, '%Y-%m-%d'), date) AS lead_day FROM staged_leads)
WINDOW same_day AS (PARTITION BY email, lead_day, resource)
QUALIFY row_number() OVER (PARTITION BY email, lead_day, resource ORDER BY fetched_at, export_id, row_no) = 1
