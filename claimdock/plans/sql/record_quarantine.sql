SELECT file_id, rec_no, kind, flaw AS reason, field, field_text, record
FROM checked_records
WHERE flaw IS NOT NULL
