SELECT file_id, ledger_id, status, n_header, n_detail, n_trailer, n_rejected
FROM file_counts
JOIN (
    SELECT file_id, max(ledger_id) AS ledger_id
    FROM entries
    GROUP BY file_id
    HAVING NOT bool_or(pending OR done)
) USING (file_id)
