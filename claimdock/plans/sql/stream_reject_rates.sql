SELECT (modified_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_files,
       count(*) FILTER (failed) AS n_failed,
       sum(f.n_records)::BIGINT AS n_records,
       sum(n_unknown_kind)::BIGINT AS n_unknown_kind,
       sum(n_bad_length)::BIGINT AS n_bad_length,
       sum(n_bad_number)::BIGINT AS n_bad_number,
       sum(n_rejected) / nullif(sum(f.n_records), 0) AS reject_rate
FROM file_counts f
GROUP BY day
