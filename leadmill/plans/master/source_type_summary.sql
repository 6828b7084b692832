SELECT source_type, count(*) AS leads, count(DISTINCT nullif(source_file, '')) AS files,
    count(*) / (SELECT count(*) FROM master_leads) AS share
FROM stored_rows
GROUP BY source_type
