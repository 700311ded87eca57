WITH landed AS (
    SELECT *
    FROM sound_details JOIN landing_files USING (file_id)
    WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id
                               ORDER BY modified_at DESC, file_id DESC, rec_no DESC) = 1
)
SELECT transaction_id,
       if(transaction_id IN (SELECT transaction_id FROM current_claims),
          'updated', 'inserted') AS action,
       transaction_status, processor_number, date_of_service, quantity_dispensed,
       file_name AS source_file_name, TIMESTAMPTZ '2024-07-01 02:30:00+00' AS load_date
FROM landed
UNION ALL
SELECT transaction_id, 'kept', transaction_status, processor_number, date_of_service,
       quantity_dispensed, source_file_name, load_date
FROM current_claims ANTI JOIN landed USING (transaction_id)
