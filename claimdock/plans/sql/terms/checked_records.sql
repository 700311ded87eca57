-- The records of the files that load, each with its flaw.
SELECT r.*, b.field, b.field_text,
       CASE WHEN kind = 'unknown' THEN 'unknown_kind'
            WHEN NOT full_length THEN 'bad_length'
            WHEN b.field IS NOT NULL THEN 'bad_number' END AS flaw
FROM records r
LEFT JOIN (SELECT file_id, rec_no,
                  min_by(field, ord) AS field, min_by(field_text, ord) AS field_text
           FROM field_values WHERE is_bad GROUP BY ALL) b USING (file_id, rec_no)
WHERE NOT failed
