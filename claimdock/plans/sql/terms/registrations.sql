-- The ledger rows that a run adds.
SELECT (SELECT coalesce(max(ledger_id), 0) FROM file_ledger)
           + row_number() OVER (ORDER BY file_id) AS ledger_id,
       file_id, file_name, file_path, NULL::VARCHAR AS is_processed,
       TIMESTAMPTZ '2024-07-01 02:30:00+00' AS file_date
FROM landing_files
WHERE file_id NOT IN (SELECT file_id FROM entries)
