-- The sound details with a few of their fields.
SELECT file_id, rec_no,
       max(long_value) FILTER (field = 'transaction_id') AS transaction_id,
       max(text_value) FILTER (field = 'transaction_status') AS transaction_status,
       max(text_value) FILTER (field = 'date_of_service') AS date_of_service,
       max(float_value) FILTER (field = 'quantity_intended_to_be_dispensed')
           AS quantity_intended_to_be_dispensed,
       max(float_value) FILTER (field = 'quantity_dispensed') AS quantity_dispensed,
       max(text_value) FILTER (field = 'processor_number') AS processor_number
FROM sound_values
WHERE kind = 'detail'
GROUP BY ALL
