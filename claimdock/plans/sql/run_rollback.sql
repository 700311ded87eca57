WITH undone AS (
    SELECT source_file_name,
           count(*) FILTER (kind = 'header') AS n_header,
           count(*) FILTER (kind = 'detail') AS n_detail,
           count(*) FILTER (kind = 'trailer') AS n_trailer
    FROM stored_rows
    WHERE load_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00'
    GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM stored_rows s WHERE s.source_file_name = u.source_file_name)
           - n_header - n_detail - n_trailer AS n_kept,
       (SELECT count(*) FROM ledger_rows
        WHERE done AND file_name = source_file_name
          AND file_date >= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS n_reopened
FROM undone u
