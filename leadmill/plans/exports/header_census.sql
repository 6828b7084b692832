WITH seen AS (
    SELECT export_id, fetched_at, coalesce(text, '') AS header
    FROM (SELECT export_id, fetched_at, unnest(header) AS text FROM export_rows)
)
SELECT s.header, a.field, count(DISTINCT s.export_id) AS exports,
    (SELECT count(DISTINCT c.export_id) FROM field_cells c WHERE c.header = s.header) AS used_exports,
    min(s.fetched_at) AS first_seen, max(s.fetched_at) AS last_seen
FROM seen s LEFT JOIN accepted_headers a ON a.header = s.header
GROUP BY s.header, a.field
