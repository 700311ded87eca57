SELECT kind AS target,
       (SELECT coalesce(max(record_id), 0) FROM stored_rows s WHERE s.kind = c.kind)
           + row_number() OVER (PARTITION BY kind ORDER BY file_id, rec_no) AS record_id,
       file_id, rec_no
FROM checked_records c
WHERE flaw IS NULL
