SELECT *
FROM compiled_fields JOIN layout_configs USING (layout_id)
WHERE sheet IN ('Header', 'Details', 'Trailer')
  AND layout_id NOT IN (SELECT layout_id FROM layout_problems)
