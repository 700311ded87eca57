SELECT d.record_id, transaction_id, d.processor_number,
       count(h.record_id) OVER (PARTITION BY d.record_id) AS n_headers,
       h.record_id AS header_record_id, processor_name, receiver_id, run_date
FROM claim_details d
LEFT JOIN claim_headers h
    ON h.source_file_name = d.source_file_name AND h.processor_number = d.processor_number
   AND h.load_date IS NOT DISTINCT FROM d.load_date
QUALIFY row_number() OVER (PARTITION BY d.record_id ORDER BY h.record_id) = 1
