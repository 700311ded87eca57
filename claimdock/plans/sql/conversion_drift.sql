SELECT field,
       count(*) FILTER (plain = signed) AS n_same,
       count(*) FILTER (plain != signed) AS n_differs,
       count(*) FILTER (has_plain AND signed IS NULL) AS n_plain_only,
       count(*) FILTER (NOT has_plain AND signed IS NOT NULL) AS n_signed_only,
       count(*) FILTER (NOT has_plain AND signed IS NULL) AS n_neither,
       count(*) FILTER (signed < 0 AND plain > 0) AS n_sign_lost
FROM claim_fields LEFT JOIN number_readings USING (field)
WHERE sheet = 'Details' AND target_type != 'string'
GROUP BY field
