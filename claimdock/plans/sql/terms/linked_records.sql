-- The records of the decodable landing files and, with a layout_id, of the loadable feed files.
WITH texts AS (
    SELECT NULL AS layout_id, file_id, file_text, 2300 AS record_length FROM file_texts
    UNION ALL
    SELECT layout_id, feed_file_id,
           replace(replace(file_text, chr(13), ''), chr(10), ''), record_length
    FROM feed_files
    JOIN (SELECT DISTINCT layout_id, record_length FROM valid_fields) USING (layout_id)
), numbered AS (
    SELECT *,
           unnest(range(1, (length(file_text) + record_length - 1) // record_length + 1)) AS rec_no
    FROM texts
), cut AS (
    SELECT * EXCLUDE (file_text),
           substring(file_text, (rec_no - 1) * record_length + 1, record_length) AS record,
           CASE record[1] WHEN '0' THEN 'header' WHEN '4' THEN 'detail' WHEN '8' THEN 'trailer'
                ELSE 'unknown' END AS kind,
           CASE record[1] WHEN '0' THEN 'Header' WHEN '4' THEN 'Details' WHEN '8' THEN 'Trailer'
                END AS sheet
    FROM numbered
), linked AS (
    SELECT *,
           max(if(kind = 'header', rec_no, NULL)) OVER so_far AS header_rec_no,
           last_value(if(kind = 'header', record[2:11], NULL) IGNORE NULLS) OVER so_far
               AS header_number
    FROM cut
    WINDOW so_far AS (PARTITION BY layout_id, file_id ORDER BY rec_no)
)
SELECT *,
       kind = 'detail' AND header_rec_no IS NULL AS is_orphan,
       bool_or(is_orphan) OVER (PARTITION BY layout_id, file_id) AS failed,
       if(kind = 'detail', record || header_number, record) AS full_record,
       length(record) = record_length AND strlen(full_record) = length(full_record) AS full_length
FROM linked
