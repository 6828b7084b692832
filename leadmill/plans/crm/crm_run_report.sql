SELECT run_id, min(called_at) AS started_at, max(called_at) AS ended_at, count(*) AS calls,
    count(*) FILTER (ok AND operation = 'create') AS created,
    count(*) FILTER (ok AND operation = 'update') AS updated,
    count(*) FILTER (ok AND operation = 'list_add') AS list_adds,
    count(*) FILTER (NOT ok AND operation IN ('search', 'create', 'update')) AS errors,
    count(*) FILTER (http_status = 429) AS rate_limited
FROM logged_calls
GROUP BY run_id
