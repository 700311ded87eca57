SELECT file_name,
       file_id IS NOT NULL AS in_landing,
       archived_at IS NOT NULL AS in_archive,
       coalesce(n, 0) AS n_registered,
       coalesce(n_yes, 0) AS n_done,
       CASE WHEN in_landing AND in_archive THEN 'in_both'
            WHEN NOT in_landing AND NOT in_archive THEN 'gone'
            WHEN in_archive AND n_done = 0 THEN 'archived_not_done'
            WHEN in_archive THEN 'archived'
            WHEN n_done > 0 THEN 'done_not_archived'
            ELSE 'waiting' END AS finding
FROM (SELECT file_name, count(*) AS n, count(*) FILTER (done) AS n_yes
      FROM ledger_rows GROUP BY ALL)
FULL JOIN landing_files USING (file_name)
FULL JOIN archived_files USING (file_name)
WHERE file_name IS NOT NULL
