WITH fields AS (
    SELECT unnest(['email', 'name', 'company', 'phone', 'country', 'state', 'city', 'address', 'date', 'resource',
        'source_type', 'source_file', 'imported_at']) AS field
),
cells AS (
    SELECT field, written, trim(written, $WHITE_SPACE) AS text, lead_at, import_time
    FROM (UNPIVOT stored_rows ON COLUMNS(* EXCLUDE (lead_id)) INTO NAME field VALUE written)
    JOIN clean_rows USING (lead_id)
)
SELECT field, count(*) FILTER (text = '') AS missing, count(*) FILTER (text <> '' AND text <> written) AS padded,
    count(DISTINCT nullif(text, '')) AS distinct_values, coalesce(max(length(text)), 0)::INTEGER AS longest,
    count(*) FILTER (text <> '' AND CASE field
        WHEN 'date' THEN lead_at IS NULL
        WHEN 'imported_at' THEN import_time IS NULL
        WHEN 'email' THEN regexp_matches(text, '[' || $WHITE_SPACE || ']') OR len(string_split(text, '@')) <> 2
            OR starts_with(text, '@') OR NOT contains(split_part(text, '@', 2), '.')
        END) AS invalid
FROM fields LEFT JOIN cells USING (field)
GROUP BY field
