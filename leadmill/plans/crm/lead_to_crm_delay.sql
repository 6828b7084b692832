WITH delays AS (
    SELECT l.import_time::DATE AS import_day, epoch_us(c.called_at) - epoch_us(l.import_time) AS micros
    FROM (FROM distinct_leads WHERE import_time IS NOT NULL) l
    ASOF LEFT JOIN (FROM logged_calls WHERE ok AND operation IN ('create', 'update')) c
        ON l.email = c.email AND l.import_time <= c.called_at
)
SELECT import_day, count(*) AS leads, count(micros) AS delivered, count(*) FILTER (micros <= 86400e6) AS within_day,
    sum(micros) / 1e6 / count(micros) AS mean_delay, max(micros) / 1e6 AS max_delay
FROM delays
GROUP BY import_day
