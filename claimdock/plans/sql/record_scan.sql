WITH lines AS (
    SELECT file_id, line_no,
           sum(length(text)) OVER (PARTITION BY file_id ORDER BY line_no) - length(text) AS start
    FROM decoded_lines
    WHERE text != ''
)
SELECT r.file_id, rec_no, record, head.line_no AS first_line, tail.line_no AS last_line,
       ((rec_no - 1) * 2300 - head.start + 1)::BIGINT AS first_column
FROM records r
ASOF JOIN lines head
    ON head.file_id = r.file_id AND (rec_no - 1) * 2300 >= head.start
ASOF JOIN lines tail
    ON tail.file_id = r.file_id AND (rec_no - 1) * 2300 + length(record) > tail.start
