SELECT CASE grouping(processor_number, load_day) WHEN 0 THEN 'day' WHEN 1 THEN 'processor'
            ELSE 'all' END AS level,
       processor_number, load_day, count(*) AS n_rows,
       count(DISTINCT source_file_name) AS n_files,
       count(DISTINCT transaction_id) AS n_transactions,
       count(*) FILTER (transaction_status = 'R') AS n_rejected,
       count(*) FILTER (transaction_status = 'X') AS n_reversed
FROM (SELECT *, (load_date AT TIME ZONE 'UTC')::DATE AS load_day FROM claim_details)
GROUP BY ROLLUP (processor_number, load_day)
