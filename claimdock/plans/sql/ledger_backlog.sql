SELECT (file_date AT TIME ZONE 'UTC')::DATE AS day,
       count(*) AS n_rows,
       count(*) FILTER (pending) AS n_pending,
       count(*) FILTER (done) AS n_done,
       count(*) FILTER (NOT pending AND NOT done) AS n_failed,
       count(DISTINCT file_path) AS n_paths,
       (sum(n_pending) OVER (ORDER BY day NULLS FIRST))::BIGINT AS backlog
FROM ledger_rows
GROUP BY day
