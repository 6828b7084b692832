WITH dated AS (
    SELECT source_type, date_trunc('week', lead_at)::DATE AS week_start,
        row_number() OVER (PARTITION BY email ORDER BY lead_at, lead_id) AS turn
    FROM distinct_leads WHERE lead_at IS NOT NULL
),
calendar AS (
    SELECT source_type,
        unnest((SELECT generate_series(min(week_start), max(week_start), INTERVAL 7 DAYS) FROM dated))::DATE
            AS week_start
    FROM (SELECT DISTINCT source_type FROM dated)
)
SELECT source_type, week_start, count(turn) AS leads, count(*) FILTER (turn = 1) AS new_contacts,
    avg(count(turn)) OVER (PARTITION BY source_type ORDER BY week_start ROWS 3 PRECEDING) AS four_week_mean
FROM calendar LEFT JOIN dated USING (source_type, week_start)
GROUP BY source_type, week_start
