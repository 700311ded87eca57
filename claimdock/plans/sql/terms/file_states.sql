-- Whether each landing file loads.
SELECT f.*, t.first_bad_line,
       (SELECT min(rec_no) FROM records r WHERE r.file_id = f.file_id AND is_orphan)
           AS first_orphan,
       t.first_bad_line IS NOT NULL
           OR f.file_id IN (SELECT file_id FROM records WHERE is_orphan) AS failed
FROM landing_files f LEFT JOIN file_texts t USING (file_id)
