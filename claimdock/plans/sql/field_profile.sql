SELECT sheet, ord, field,
       count(field_text) AS n_records,
       count(*) FILTER (field_text = '') AS n_blank,
       count(DISTINCT nullif(field_text, '')) AS n_distinct,
       count(*) FILTER (regexp_full_match(field_text, '[0-9]+')) AS n_digits,
       min(length(nullif(field_text, '')))::INTEGER AS min_length,
       max(length(nullif(field_text, '')))::INTEGER AS max_length
FROM claim_fields LEFT JOIN field_values USING (sheet, ord, field)
GROUP BY ALL
