SELECT file_id, file_name,
       CASE WHEN failed THEN 'failed' WHEN a.archived_at IS NOT NULL THEN 'name_taken'
            ELSE 'moved' END AS outcome,
       if(outcome = 'moved', '/data/archive/' || file_name, file_path) AS final_path,
       if(outcome = 'moved', TIMESTAMPTZ '2024-07-01 02:30:00+00', NULL) AS archived_at
FROM file_states LEFT JOIN archived_files a USING (file_name)
