WITH answers AS (
    SELECT *, max(turn) FILTER (http_status = 200) OVER (PARTITION BY url) AS last_good_turn
    FROM (
        SELECT url, fetched_at, http_status,
            row_number() OVER (PARTITION BY url ORDER BY fetched_at, response_id) AS turn
        FROM download_responses
    )
),
configured AS (SELECT *, trim(coalesce(download_key, ''), $WHITE_SPACE) = '' AS is_blank FROM lead_keys)
SELECT account_id, lead_type,
    CASE WHEN is_blank THEN 'unset'
        WHEN count(turn) = 0 THEN 'untried'
        WHEN last(http_status ORDER BY turn) = 200 THEN 'working'
        WHEN last(http_status ORDER BY turn) IN (401, 403, 404, 410) THEN 'refused'
        ELSE 'failing' END AS health,
    max(fetched_at) FILTER (http_status = 200) AS last_good_at,
    count(*) FILTER (turn > coalesce(last_good_turn, 0)) AS failures_since
FROM configured
LEFT JOIN answers ON url = if(is_blank, NULL, 'https://panel.portal.example/download?key=' || download_key)
GROUP BY account_id, lead_type, is_blank
