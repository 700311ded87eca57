WITH stored AS (
    SELECT source_file_name, count(*) AS n_rows,
           count(*) FILTER (kind = 'header') AS n_header,
           count(*) FILTER (kind = 'detail') AS n_detail,
           count(*) FILTER (kind = 'trailer') AS n_trailer
    FROM stored_rows
    GROUP BY ALL
), landed AS (
    SELECT *, file_name AS source_file_name FROM file_counts WHERE NOT failed
)
SELECT source_file_name,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN n_rows IS NULL THEN 'added'
            ELSE 'replaced' END AS action,
       if(action = 'replaced', n_rows, 0) AS n_removed,
       coalesce(l.n_header, s.n_header) AS n_header,
       coalesce(l.n_detail, s.n_detail) AS n_detail,
       coalesce(l.n_trailer, s.n_trailer) AS n_trailer
FROM stored s FULL JOIN landed l USING (source_file_name)
