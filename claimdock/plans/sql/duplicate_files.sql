SELECT file_id,
       first_value(file_id) OVER (copies ORDER BY modified_at, file_id) AS original_file_id,
       count(*) OVER copies AS n_files,
       length(file_text) AS n_chars
FROM landing_files JOIN file_texts USING (file_id)
WHERE file_text != ''
WINDOW copies AS (PARTITION BY file_text)
QUALIFY n_files > 1
