SELECT source_file_name, load_date, processor_number,
       count(*) FILTER (kind = 'detail') AS n_details,
       count(*) FILTER (kind = 'trailer') AS n_trailers,
       sum(transaction_count)::BIGINT AS declared,
       declared - n_details AS n_missing,
       CASE WHEN n_trailers = 0 THEN 'no_trailer' WHEN declared IS NULL THEN 'no_count'
            WHEN n_missing > 0 THEN 'short' WHEN n_missing < 0 THEN 'surplus'
            ELSE 'ok' END AS verdict
FROM stored_rows
WHERE kind != 'header'
GROUP BY source_file_name, load_date, processor_number
