WITH limited AS (
    SELECT *, called_at > lag(called_at) OVER (PARTITION BY run_id ORDER BY called_at, call_id) + INTERVAL 30 SECONDS
        AS after_pause
    FROM logged_calls WHERE http_status = 429
)
SELECT run_id, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls,
    count(DISTINCT email) AS emails
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY run_id ORDER BY called_at, call_id) AS episode
    FROM limited
)
GROUP BY run_id, episode
