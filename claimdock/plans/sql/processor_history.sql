WITH days AS (
    SELECT processor_number, day,
           struct_pack(processor_name, processor_address, processor_city, processor_state,
                       processor_zip) AS stated
    FROM claim_headers JOIN calendar ON day_text = run_date
    WHERE processor_number != ''
    QUALIFY record_id = max(record_id) OVER (PARTITION BY processor_number, day)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY processor_number ORDER BY day)
              - row_number() OVER (PARTITION BY processor_number, stated ORDER BY day) AS run
    FROM days
)
SELECT processor_number, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY processor_number ORDER BY min(day)) AS valid_to,
       unnest(stated), count(*) AS n_days
FROM runs
GROUP BY processor_number, stated, run
