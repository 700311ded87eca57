SELECT file_id, rec_no,
       CASE WHEN kind = 'header' THEN if(closed_at IS NULL, 'header_unclosed', NULL)
            WHEN header_rec_no IS NULL OR rec_no > closed_at THEN kind || '_outside'
            WHEN rec_no = closed_at AND record[2:11] != header_number THEN 'processor_differs'
            END AS fault,
       header_rec_no
FROM (SELECT *, min(rec_no) FILTER (kind = 'trailer')
                    OVER (PARTITION BY file_id, header_rec_no) AS closed_at
      FROM records WHERE kind != 'unknown')
WHERE fault IS NOT NULL
