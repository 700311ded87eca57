SELECT file_id
FROM landing_files LEFT JOIN entries USING (file_id)
GROUP BY file_id
HAVING count(ledger_id) = 0 OR (bool_or(pending) AND NOT bool_or(done))
