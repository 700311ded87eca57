SELECT if(flaw IS NULL, kind, 'quarantine') AS target, file_id, count(*) AS n_rows,
       count(DISTINCT rec_no) AS n_rec_nos, sum(rec_no)::BIGINT AS rec_no_sum
FROM checked_records JOIN landing_files USING (file_id)
GROUP BY ALL
