SELECT file_id, rec_no,
       max(long_value) FILTER (field = 'record_code') AS record_code,
       max(text_value) FILTER (field = 'processor_number') AS processor_number,
       max(long_value) FILTER (field = 'transaction_count') AS transaction_count,
       max(float_value) FILTER (field = 'not_available_1') AS not_available_1,
       max(float_value) FILTER (field = 'not_available_2') AS not_available_2,
       max(float_value) FILTER (field = 'not_available_3') AS not_available_3,
       max(float_value) FILTER (field = 'not_available_4') AS not_available_4,
       max(text_value) FILTER (field = 'filler') AS filler,
       file_name AS source_file_name,
       'Trailer_' || replace(file_name, '.txt', '2024_07_01_0230') || '.txt' AS trailer_part_file,
       TIMESTAMPTZ '2024-07-01 02:30:00+00' AS load_date
FROM sound_values JOIN landing_files USING (file_id)
WHERE kind = 'trailer'
GROUP BY file_id, rec_no, file_name
