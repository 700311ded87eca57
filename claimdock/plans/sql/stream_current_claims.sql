SELECT transaction_id, record_id, source_file_name, load_date, transaction_status,
       quantity_dispensed, n_rows
FROM current_claims
