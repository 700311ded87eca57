SELECT layout_id, sheet, clean_name,
       count(*) AS n_fields, count(DISTINCT field_name) AS n_spellings,
       min(ord) AS first_ord, max(ord) AS last_ord
FROM compiled_fields
WHERE layout_id IS NOT NULL AND clean_name IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
