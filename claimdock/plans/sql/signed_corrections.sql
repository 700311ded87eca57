SELECT file_id, rec_no, field, field_text,
       regexp_replace(plain::VARCHAR, '\.?0*$', '') AS plain_value,
       regexp_replace(signed::VARCHAR, '\.?0*$', '') AS signed_value
FROM number_readings
WHERE signed IS NOT NULL AND signed IS DISTINCT FROM plain
