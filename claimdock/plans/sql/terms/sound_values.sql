-- Each field of each sound record.
SELECT v.*, c.kind
FROM field_values v JOIN checked_records c USING (file_id, rec_no)
WHERE c.flaw IS NULL
