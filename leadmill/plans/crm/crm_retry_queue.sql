SELECT email, count(*) OVER same_email AS failures, min(called_at) OVER same_email AS first_failed_at,
    call_id AS last_call_id, http_status AS last_status,
    http_status IS NULL OR http_status = 429 OR http_status >= 500 AS retryable
FROM logged_calls f
WHERE NOT ok AND operation IN ('search', 'create', 'update') AND NOT EXISTS (
    FROM logged_calls s
    WHERE s.email = f.email AND s.ok AND s.operation IN ('create', 'update')
        AND (s.called_at, s.call_id) > (f.called_at, f.call_id)
)
WINDOW same_email AS (PARTITION BY email)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY called_at DESC, call_id DESC) = 1
