WITH looks AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY listed_at, listing_id) AS turn
    FROM folder_listings WHERE file_names IS NOT NULL
),
finds AS (
    SELECT l.page_id, l.turn, l.listed_at, min(l.name) AS file_name, count(DISTINCT l.name) AS new_files
    FROM (SELECT *, unnest(file_names) AS name FROM looks) l JOIN looks b ON b.page_id = l.page_id AND b.turn = 1
    WHERE ends_with(l.name, '.xlsx') AND NOT list_contains(b.file_names, l.name)
        AND l.listed_at < b.listed_at + INTERVAL 60 SECONDS
    GROUP BY l.page_id, l.turn, l.listed_at
    QUALIFY row_number() OVER (PARTITION BY l.page_id ORDER BY l.turn) = 1
)
SELECT page_id, if(file_name IS NULL, 'timeout', 'downloaded') AS status, file_name,
    coalesce(new_files, 0) AS new_files, listed_at AS found_at
FROM (SELECT DISTINCT page_id FROM looks) LEFT JOIN finds USING (page_id)
