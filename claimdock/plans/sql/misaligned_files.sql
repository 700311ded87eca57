WITH lines AS (
    SELECT file_id, line_no, length(text) AS n_chars,
           (sum(n_chars) OVER (PARTITION BY file_id ORDER BY line_no) - n_chars) % 2300
               AS line_shift
    FROM decoded_lines
    QUALIFY bool_and(text IS NOT NULL) OVER (PARTITION BY file_id)
), files AS (
    SELECT file_id,
           min(line_no) FILTER (line_shift != 0) AS first_off_line,
           (min_by(line_shift, line_no) FILTER (line_shift != 0))::INTEGER AS shift,
           count(*) FILTER (line_shift != 0) AS n_off,
           count(*) AS n_full
    FROM lines
    WHERE n_chars = 2300
    GROUP BY file_id
)
SELECT file_id, first_off_line, shift,
       (SELECT max(line_no) FROM lines l
        WHERE l.file_id = f.file_id AND line_no < first_off_line AND n_chars NOT IN (0, 2300))
           AS suspect_line,
       n_off, n_full
FROM files f
WHERE n_off > 0
