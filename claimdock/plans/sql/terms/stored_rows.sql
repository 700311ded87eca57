-- The rows of the three claim tables together.
SELECT 'header' AS kind, record_id, source_file_name, load_date, processor_number,
       NULL AS transaction_count
FROM claim_headers
UNION ALL
SELECT 'detail', record_id, source_file_name, load_date, processor_number, NULL FROM claim_details
UNION ALL
SELECT 'trailer', record_id, source_file_name, load_date, processor_number, transaction_count
FROM claim_trailers
