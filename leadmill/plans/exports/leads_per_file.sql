SELECT export_id, source_file AS file_name, source_type, count(*) AS data_rows,
    count(*) FILTER (email <> '') AS leads,
    count(DISTINCT (email, date, resource)) FILTER (email <> '') AS distinct_keys,
    count(DISTINCT email) FILTER (email <> '') AS contacts
FROM read_rows
GROUP BY ALL
