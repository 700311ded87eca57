-- Each filled number of a sliceable detail, read plainly and as a zoned decimal.
WITH zoned AS (
    SELECT *, strpos('{ABCDEFGHI}JKLMNOPQR', field_text[-1]) - 1 AS punch,
           CASE WHEN regexp_full_match(field_text, '[+-]?[0-9]+') THEN field_text
                WHEN regexp_full_match(field_text, '[0-9]*[{}A-R]')
                THEN if(punch >= 10, '-', '') || field_text[:-2] || punch % 10 END AS unscaled
    FROM field_values
    WHERE sheet = 'Details' AND target_type != 'string' AND field_text != ''
)
SELECT file_id, rec_no, field, field_text, NOT is_bad AS has_plain,
       if(is_bad, NULL, try_cast(number AS DECIMAL(38, 12))) AS plain,
       (unscaled || 'e-' || coalesce(fraction_digits, 0))::DECIMAL(38, 12) AS signed
FROM zoned
