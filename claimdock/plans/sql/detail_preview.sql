SELECT (row_number() OVER (ORDER BY file_id, rec_no))::INTEGER AS place, file_id, rec_no,
       quantity_intended_to_be_dispensed, quantity_dispensed
FROM sound_details
QUALIFY place <= 30
