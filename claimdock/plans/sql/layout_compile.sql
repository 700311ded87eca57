SELECT layout_id, sheet, ord, column_name, start_pos, width, target_type,
       whole_digits, fraction_digits
FROM compiled_fields
WHERE layout_id IS NOT NULL
