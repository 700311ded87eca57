-- The text of each file that has lines; null if the file is undecodable.
SELECT file_id,
       min(line_no) FILTER (text IS NULL) AS first_bad_line,
       CASE WHEN first_bad_line IS NULL THEN string_agg(text, '' ORDER BY line_no) END AS file_text
FROM decoded_lines
GROUP BY file_id
