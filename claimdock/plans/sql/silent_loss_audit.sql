SELECT source_file_name AS file_name,
       count(*) FILTER (kind = 'ledger') AS n_done,
       count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'detail') AS n_detail,
       count(*) FILTER (kind = 'trailer') AS n_trailer,
       CASE WHEN n_done = 0 THEN 'not_in_ledger'
            WHEN n_done = count(*) THEN 'nothing_stored'
            WHEN n_header = 0 THEN 'no_header'
            WHEN n_trailer = 0 THEN 'no_trailer'
            WHEN n_detail = 0 AND max(transaction_count) > 0 THEN 'no_details'
            ELSE 'ok' END AS finding
FROM (SELECT * FROM stored_rows
      UNION ALL BY NAME
      SELECT 'ledger' AS kind, file_name AS source_file_name FROM ledger_rows WHERE done)
WHERE source_file_name IS NOT NULL
GROUP BY source_file_name
