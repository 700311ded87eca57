SELECT processor_number,
       (row_number() OVER (of_processor
                           ORDER BY sha256(record_id::VARCHAR), record_id))::INTEGER AS place,
       record_id, transaction_id, source_file_name, count(*) OVER of_processor AS n_population
FROM claim_details
WINDOW of_processor AS (PARTITION BY processor_number)
QUALIFY place <= 20
