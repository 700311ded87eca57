SELECT source_file_name, load_date,
       count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'detail') AS n_detail,
       count(*) FILTER (kind = 'trailer') AS n_trailer,
       coalesce(sum(transaction_count), 0)::BIGINT AS declared,
       n_header > 0 AND n_trailer = n_header AND count(transaction_count) = n_trailer
           AND n_detail = declared AS complete
FROM stored_rows
GROUP BY source_file_name, load_date
