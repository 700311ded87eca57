SELECT file_id, file_name,
       CASE WHEN first_bad_line IS NOT NULL THEN 'undecodable' WHEN failed THEN 'orphan'
            WHEN n_records = 0 THEN 'empty' WHEN n_rejected > 0 THEN 'flawed'
            ELSE 'clean' END AS verdict,
       first_bad_line,
       coalesce(first_orphan, first_flawed) AS first_flaw_rec_no,
       if(failed, NULL, n_records - n_rejected) AS n_sound,
       if(failed, NULL, n_unknown_kind) AS n_unknown_kind,
       if(failed, NULL, n_bad_length) AS n_bad_length,
       if(failed, NULL, n_bad_number) AS n_bad_number
FROM file_counts
