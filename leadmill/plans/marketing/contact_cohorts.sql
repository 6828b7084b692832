WITH dated AS (
    SELECT *, min(lead_at) OVER (PARTITION BY email) AS first_at FROM distinct_leads WHERE lead_at IS NOT NULL
),
sized AS (
    SELECT *, count(DISTINCT email) OVER (PARTITION BY strftime(first_at, '%Y-%m')) AS cohort_size FROM dated
)
SELECT strftime(first_at, '%Y-%m') AS cohort, date_diff('month', first_at, lead_at)::INTEGER AS months_since,
    cohort_size, count(DISTINCT email) AS active, count(DISTINCT email) FILTER (source_type = 'Quotation') AS quoting,
    count(DISTINCT email) / cohort_size AS retention
FROM sized
GROUP BY cohort, months_since, cohort_size
