SELECT coalesce(strftime(day, '%Y-%m'), 'unknown') AS service_month, count(*) AS n_rows,
       count(DISTINCT source_file_name) AS n_source_files,
       min(record_id) AS min_record_id, max(record_id) AS max_record_id
FROM claim_details LEFT JOIN calendar ON day_text = date_of_service
GROUP BY ALL
