SELECT ledger_id, file_name, file_path, coalesce(status, l.is_processed) AS is_processed, file_date,
       update_id, coalesce(status, l.is_processed) IS DISTINCT FROM l.is_processed AS changed
FROM file_ledger l LEFT JOIN status_updates USING (ledger_id)
QUALIFY row_number() OVER (PARTITION BY ledger_id
                           ORDER BY event_ts DESC NULLS LAST, update_id DESC) = 1
