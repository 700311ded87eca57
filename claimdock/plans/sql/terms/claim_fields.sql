SELECT sheet, ord, lower(column_name) AS field, start_pos, width, target_type,
       whole_digits, fraction_digits
FROM compiled_fields
WHERE layout_id IS NULL
