SELECT DISTINCT email, date, resource, lead_at
FROM staged_leads
WHERE fetched_at BETWEEN lead_at AND lead_at + INTERVAL 72 HOURS
