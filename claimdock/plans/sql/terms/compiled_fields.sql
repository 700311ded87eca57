-- Every layout compiled; the claim layout is the one without a layout_id.
WITH parsed AS (
    SELECT *,
           nullif(array_to_string(list_transform(
               regexp_extract_all(field_name, '[^:()\-?/\\.$%\pZ\t-\r\x1c-\x1f\x85]+'),
               lambda word: upper(word[1]) || lower(word[2:])), '_'), '') AS clean_name,
           try_cast(regexp_extract(field_length, '^ *([0-9]{1,6})s *$', 1) AS INTEGER) AS width,
           len(string_split(coalesce(size, ''), ',')) AS n_parts,
           CASE WHEN lower(conversion) IN ('numeric', 'number') AND n_parts = 1 THEN 'bigint'
                WHEN lower(conversion) IN ('numeric', 'decimal') AND n_parts = 2 THEN 'float'
                ELSE 'string' END AS target_type,
           CASE WHEN target_type = 'float'
                     AND regexp_full_match(size, ' *[0-9]{1,6} *, *[0-9]{1,6} *')
                THEN string_split(size, ',')::INTEGER[] END AS digits
    FROM (SELECT * FROM layout_fields UNION ALL BY NAME SELECT * FROM claim_layout)
)
SELECT *, digits[1] AS whole_digits, digits[2] AS fraction_digits,
       CASE WHEN count(*) OVER namesakes = 1 THEN clean_name
            ELSE clean_name || '_' || row_number() OVER (namesakes ORDER BY ord) END AS column_name,
       CASE WHEN count(*) OVER earlier = count(width) OVER earlier
            THEN 1 + coalesce(sum(width) OVER earlier, 0) END::BIGINT AS start_pos
FROM parsed
WINDOW namesakes AS (PARTITION BY layout_id, sheet, clean_name),
       earlier AS (PARTITION BY layout_id, sheet ORDER BY ord
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
