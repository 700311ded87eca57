SELECT feed_name, sheet, column_name,
       if(count(DISTINCT target_type) = 1, min(target_type), 'string') AS target_type,
       max(width) AS max_width, min(version_no) AS first_version, max(version_no) AS last_version,
       count(*) AS n_versions,
       last_version = max(last_version) OVER (PARTITION BY feed_name) AS in_latest
FROM valid_fields
GROUP BY feed_name, sheet, column_name
