WITH spread AS (
    SELECT status,
           to_timestamp((floor(epoch(event_ts) / 3600) - unnest(range(6))) * 3600) AS window_start
    FROM (SELECT DISTINCT * FROM status_updates WHERE event_ts IS NOT NULL)
)
SELECT window_start, window_start + INTERVAL 6 HOUR AS window_end, count(*) AS n_updates,
       count(*) FILTER (status = 'yes') AS n_loaded,
       count(*) FILTER (status = 'failed') AS n_failed,
       n_failed / nullif(n_loaded + n_failed, 0) AS failure_rate
FROM spread
GROUP BY window_start
