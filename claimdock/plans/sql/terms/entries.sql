-- The ledger rows that are about the present delivery of a landing file.
SELECT f.file_id, l.ledger_id, l.pending, l.done
FROM landing_files f
JOIN ledger_rows l ON l.file_path = f.file_path AND l.file_date >= f.modified_at
