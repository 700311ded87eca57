WITH finished AS (
    SELECT ledger_id, file_date, min(event_ts) AS finish
    FROM file_ledger JOIN status_updates USING (ledger_id)
    WHERE status = 'yes' AND event_ts >= file_date
    GROUP BY ALL
), days AS (
    SELECT (file_date AT TIME ZONE 'UTC')::DATE AS day,
           count(*) AS n_finished,
           count(*) FILTER (EXISTS (
               SELECT * FROM status_updates u
               WHERE u.ledger_id = f.ledger_id AND status = 'failed' AND event_ts < finish
           )) AS n_retried,
           list_sort(list((epoch_us(finish) - epoch_us(file_date)) // 1000000)) AS waits
    FROM finished f
    GROUP BY day
)
SELECT day, n_finished, n_retried,
       waits[(n_finished + 1) // 2] AS p50_seconds,
       waits[(95 * n_finished + 99) // 100] AS p95_seconds,
       waits[-1] AS max_seconds
FROM days
