SELECT ledger_id, file_name, file_path, file_date, file_id,
       CASE WHEN file_id IS NULL THEN 'missing'
            WHEN file_id IN (SELECT file_id FROM entries WHERE done) THEN 'already_done'
            WHEN ledger_id > min(ledger_id) OVER (PARTITION BY file_id) THEN 'repeat'
            ELSE 'process' END AS action
FROM ledger_rows l LEFT JOIN entries USING (ledger_id)
WHERE l.pending
