WITH marked AS (
    SELECT record_id, source_file_name, load_date,
           load_date IS DISTINCT FROM max(load_date) OVER (PARTITION BY source_file_name)
               AS is_older,
           min(record_id) OVER (PARTITION BY row(*COLUMNS(* EXCLUDE (record_id)))) AS first_id
    FROM claim_details
)
SELECT record_id, source_file_name, load_date, if(is_older, 'older_load', 'repeat') AS reason,
       if(is_older, NULL, first_id) AS kept_record_id
FROM marked
WHERE is_older OR record_id != first_id
