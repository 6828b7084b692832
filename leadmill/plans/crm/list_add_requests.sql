WITH owed AS (
    SELECT run_id, email, call_id, if(json_valid(response), response, '{}') AS answer
    FROM logged_calls
    ANTI JOIN (FROM logged_calls WHERE ok AND operation = 'list_add') USING (run_id, email)
    WHERE ok AND operation IN ('create', 'update')
    QUALIFY row_number() OVER (PARTITION BY run_id, email ORDER BY called_at DESC, call_id DESC) = 1
)
SELECT run_id, email, call_id,
    if(json_type(answer, '/id') = 'VARCHAR', json_extract_string(answer, '/id'), NULL) AS id_text,
    if(regexp_full_match(id_text, '[0-9]+'), try_cast(id_text AS BIGINT), NULL) AS vid,
    '{"vids":[' || vid || ']}' AS payload
FROM owed
