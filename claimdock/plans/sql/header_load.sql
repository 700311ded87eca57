SELECT file_id, rec_no,
       max(long_value) FILTER (field = 'record_code') AS record_code,
       max(text_value) FILTER (field = 'processor_number') AS processor_number,
       max(text_value) FILTER (field = 'processor_name') AS processor_name,
       max(text_value) FILTER (field = 'processor_address') AS processor_address,
       max(text_value) FILTER (field = 'processor_city') AS processor_city,
       max(text_value) FILTER (field = 'processor_state') AS processor_state,
       max(text_value) FILTER (field = 'processor_zip') AS processor_zip,
       max(text_value) FILTER (field = 'processor_phone') AS processor_phone,
       max(text_value) FILTER (field = 'receiver_id') AS receiver_id,
       max(text_value) FILTER (field = 'run_date') AS run_date,
       max(text_value) FILTER (field = 'run_time') AS run_time,
       max(text_value) FILTER (field = 'file_content_type') AS file_content_type,
       max(text_value) FILTER (field = 'version_number') AS version_number,
       max(text_value) FILTER (field = 'filler') AS filler,
       max(text_value) FILTER (field = 'copyright_notice') AS copyright_notice,
       file_name AS source_file_name,
       'Header_' || replace(file_name, '.txt', '2024_07_01_0230') || '.txt' AS header_part_file,
       TIMESTAMPTZ '2024-07-01 02:30:00+00' AS load_date
FROM sound_values JOIN landing_files USING (file_id)
WHERE kind = 'header'
GROUP BY file_id, rec_no, file_name
