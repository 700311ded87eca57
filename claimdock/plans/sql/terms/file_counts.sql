-- Each landing file with the number of its records by kind and by flaw.
SELECT file_id, file_name, modified_at, f.failed, first_bad_line, first_orphan,
       if(f.failed, 'failed', 'yes') AS status,
       count(*) FILTER (kind = 'header' AND flaw IS NULL) AS n_header,
       count(*) FILTER (kind = 'detail' AND flaw IS NULL) AS n_detail,
       count(*) FILTER (kind = 'trailer' AND flaw IS NULL) AS n_trailer,
       count(*) FILTER (flaw = 'unknown_kind') AS n_unknown_kind,
       count(*) FILTER (flaw = 'bad_length') AS n_bad_length,
       count(*) FILTER (flaw = 'bad_number') AS n_bad_number,
       count(flaw) AS n_rejected,
       count(rec_no) AS n_records,
       min(rec_no) FILTER (flaw IS NOT NULL) AS first_flawed,
       coalesce(sum(rec_no) FILTER (kind = 'detail' AND flaw IS NULL), 0)::BIGINT
           AS detail_rec_no_sum
FROM file_states f LEFT JOIN checked_records USING (file_id)
GROUP BY ALL
