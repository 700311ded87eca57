SELECT file_id, file_name, status, n_header, n_detail, n_trailer, n_rejected
FROM file_counts SEMI JOIN due_files USING (file_id)
UNION ALL
SELECT file_id, file_name, 'skipped', 0, 0, 0, 0
FROM landing_files ANTI JOIN due_files USING (file_id)
