WITH lines AS (
    SELECT *, CASE WHEN hex(line_bytes) LIKE '%0D0A' THEN 'crlf'
                   WHEN hex(line_bytes) LIKE '%0A' THEN 'lf'
                   WHEN hex(line_bytes) LIKE '%0D' THEN 'cr' END AS ending
    FROM decoded_lines
)
SELECT file_id, file_name,
       coalesce(sum(octet_length(line_bytes)), 0)::BIGINT AS size_bytes,
       count(line_no) AS n_lines,
       CASE count(DISTINCT ending) WHEN 0 THEN 'none' WHEN 1 THEN min(ending)
            ELSE 'mixed' END AS line_ends,
       if(count(text) = count(line_no), coalesce(sum(length(text)), 0), NULL)::BIGINT AS n_chars,
       ceil(n_chars / 2300)::BIGINT AS n_records,
       (n_chars % 2300)::INTEGER AS tail_chars
FROM landing_files LEFT JOIN lines USING (file_id)
GROUP BY file_id, file_name
