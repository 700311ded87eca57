-- Each line without CR and LF; the text is null if the line is not UTF-8.
SELECT file_id, line_no, line_bytes,
       replace(replace(try(decode(line_bytes)), chr(13), ''), chr(10), '') AS text
FROM file_lines
