SELECT file_id, header_rec_no,
       regexp_replace(header_number, '^[\t-\r\x1c- ]+|[\t-\r\x1c- ]+$', '', 'g')
           AS processor_number,
       count(*) FILTER (kind = 'detail') AS n_details,
       count(*) FILTER (kind = 'detail' AND flaw IS NULL) AS n_sound,
       count(*) FILTER (kind = 'trailer') AS n_trailers,
       first(long_value ORDER BY rec_no) FILTER (kind = 'trailer') AS declared,
       CASE WHEN n_trailers = 0 THEN 'no_trailer' WHEN declared IS NULL THEN 'no_count'
            WHEN declared != n_details THEN 'count_differs'
            WHEN n_sound < n_details THEN 'rows_rejected' ELSE 'ok' END AS verdict
FROM checked_records
LEFT JOIN (SELECT file_id, rec_no, long_value FROM sound_values WHERE field = 'transaction_count')
    USING (file_id, rec_no)
WHERE header_rec_no IS NOT NULL
GROUP BY file_id, header_rec_no, header_number
