SELECT file_id, rec_no,
       sum(length(regexp_replace(field_text, '[\x00-\x7f]', '', 'g')))::INTEGER AS n_non_ascii,
       max(long_value) FILTER (field = 'transaction_id') AS transaction_id,
       max(text_value) FILTER (field = 'cardholder_first_name') AS cardholder_first_name,
       max(text_value) FILTER (field = 'patient_last_name') AS patient_last_name,
       max(text_value) FILTER (field = 'pharmacy_name') AS pharmacy_name,
       max(float_value) FILTER (field = 'quantity_dispensed') AS quantity_dispensed,
       max(text_value) FILTER (field = 'processor_number') AS processor_number
FROM sliced_fields
WHERE layout_id IS NULL AND sheet = 'Details' AND NOT full_length
GROUP BY file_id, rec_no
HAVING NOT bool_or(is_bad)
