WITH open_rows AS (
    SELECT ledger_id, file_name, file_path, file_date, file_id, 'closed' AS change
    FROM ledger_rows l LEFT JOIN entries USING (ledger_id)
    WHERE l.pending
    UNION ALL
    SELECT ledger_id, file_name, file_path, file_date, file_id, 'added' FROM registrations
)
SELECT ledger_id, o.file_name, o.file_path,
       CASE WHEN file_id IS NULL THEN 'failed'
            WHEN file_id IN (SELECT file_id FROM entries WHERE done) THEN 'yes'
            WHEN failed THEN 'failed' ELSE 'yes' END AS is_processed,
       file_date, change
FROM open_rows o LEFT JOIN file_states USING (file_id)
UNION ALL
SELECT ledger_id, file_name, file_path, is_processed, file_date, 'none'
FROM ledger_rows
WHERE NOT pending
