WITH letters AS (
    SELECT file_id, rec_no, sheet, field,
           unnest(string_split(substring(record, start_pos, width), '')) AS letter
    FROM records JOIN claim_fields USING (sheet)
    WHERE NOT failed AND strlen(record) > length(record)
)
SELECT sheet, field, unicode(letter) AS code_point, strlen(letter)::INTEGER AS n_bytes,
       count(*) AS n_found, count(DISTINCT (file_id, rec_no)) AS n_records,
       count(DISTINCT file_id) AS n_files
FROM letters
WHERE unicode(letter) > 127
GROUP BY ALL
