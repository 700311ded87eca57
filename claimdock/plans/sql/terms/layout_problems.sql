WITH sheets AS (
    SELECT layout_id, feed_name, record_length, unnest(['Header', 'Details', 'Trailer']) AS sheet
    FROM layout_configs
), of_fields AS (
    SELECT layout_id, feed_name, sheet, ord,
           unnest([CASE WHEN column_name IS NULL THEN 'bad_name' END,
                   CASE WHEN width IS NULL THEN 'bad_width' END,
                   CASE WHEN conversion IS NULL THEN 'no_conversion' END,
                   CASE WHEN target_type = 'float' AND digits IS NULL THEN 'bad_size' END,
                   CASE WHEN count(column_name)
                             OVER (PARTITION BY layout_id, sheet, lower(column_name)) > 1
                        THEN 'name_clash' END]) AS problem
    FROM sheets JOIN compiled_fields USING (layout_id, sheet)
), of_sheets AS (
    SELECT layout_id, feed_name, sheet, NULL::INTEGER AS ord,
           CASE WHEN count(ord) = 0 THEN 'missing_sheet'
                WHEN count(width) = count(ord)
                     AND (record_length IS NULL OR record_length < 11
                          OR record_length != sum(width) - if(sheet = 'Details', 10, 0))
                THEN 'length_mismatch' END AS problem
    FROM sheets LEFT JOIN compiled_fields USING (layout_id, sheet)
    GROUP BY layout_id, feed_name, sheet, record_length
)
SELECT * FROM (SELECT * FROM of_fields UNION ALL SELECT * FROM of_sheets) WHERE problem IS NOT NULL
