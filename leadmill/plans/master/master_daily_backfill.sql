WITH days AS (
    SELECT r.fetched_at::DATE AS run_day, count(DISTINCT export_id) AS exports, count(turn) AS leads,
        count(*) FILTER (turn = 1) AS added
    FROM landed_rows r LEFT JOIN staged_leads USING (export_id, row_no)
    GROUP BY ALL
)
SELECT *, leads - added AS duplicates, (sum(added) OVER (ORDER BY run_day))::BIGINT AS total
FROM days
