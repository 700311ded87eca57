SELECT sheet, field,
       regexp_replace(regexp_replace(field_text, '[A-Za-z]', 'A', 'g'), '[0-9]+', '9', 'g')
           AS shape,
       count(*) AS n_values, count(DISTINCT file_id) AS n_files, min(field_text) AS example
FROM field_values
WHERE is_bad
GROUP BY ALL
