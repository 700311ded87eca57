SELECT file_id AS feed_file_id, rec_no, sheet, ord, column_name, text_value, long_value, float_value
FROM sliced_fields
WHERE layout_id IS NOT NULL AND full_length
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY file_id, rec_no)
