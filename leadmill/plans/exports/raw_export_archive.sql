SELECT source_type, fetched_at::DATE AS fetch_day, count(DISTINCT export_id) AS exports,
    count(DISTINCT account_id) AS accounts, count(*) AS data_rows,
    coalesce(sum(len([cell FOR cell IN cells IF cell <> ''])), 0)::BIGINT AS filled_cells
FROM landed_rows
GROUP BY ALL
