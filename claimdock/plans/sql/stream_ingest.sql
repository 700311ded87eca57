SELECT file_id, rec_no, transaction_id, transaction_status, date_of_service, quantity_dispensed,
       processor_number, file_name AS source_file_name
FROM sound_details JOIN landing_files USING (file_id)
