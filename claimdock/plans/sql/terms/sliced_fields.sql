-- Each field of each sliceable record: its text, its exact reading, and its value.
WITH texts AS (
    SELECT r.layout_id, file_id, rec_no, r.sheet, ord, column_name, lower(column_name) AS field,
           target_type, whole_digits, fraction_digits, full_length,
           regexp_replace(substring(full_record, start_pos, width),
                          '^[\t-\r\x1c- ]+|[\t-\r\x1c- ]+$', '', 'g') AS field_text
    FROM linked_records r
    JOIN compiled_fields f ON f.layout_id IS NOT DISTINCT FROM r.layout_id AND f.sheet = r.sheet
    WHERE NOT failed AND length(record) = record_length
), spelled AS (
    SELECT *,
           CASE target_type
               WHEN 'bigint' THEN field_text
               WHEN 'float' THEN left(field_text, whole_digits) || '.'
                   || if(fraction_digits = 0, field_text, right(field_text, fraction_digits))
           END AS with_point,
           regexp_replace(regexp_replace(with_point, '[{}]', '', 'g'),
                          '^[\t-\r\x1c- ]+|[\t-\r\x1c- ]+$', '', 'g') AS number
    FROM texts
)
SELECT *,
       CASE WHEN target_type = 'string' THEN field_text END AS text_value,
       CASE WHEN target_type = 'bigint' AND regexp_full_match(number, '[+-]?[0-9]+')
            THEN try_cast(number AS BIGINT) END AS long_value,
       CASE WHEN target_type = 'float'
                 AND regexp_full_match(number, '[+-]?([0-9]+\.[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN coalesce(try_cast(try_cast(number AS DOUBLE) AS REAL),
                          if(number LIKE '-%', '-inf', 'inf')::REAL) END AS float_value,
       target_type != 'string' AND field_text != ''
           AND long_value IS NULL AND float_value IS NULL AS is_bad
FROM spelled
