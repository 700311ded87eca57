SELECT field, field_value, count(*) AS n_rows, n_total
FROM (SELECT *, count(*) OVER () AS n_total FROM claim_details)
UNPIVOT (field_value FOR field IN (processor_number, product_service_id, service_provider_id,
                                   prescriber_id))
WHERE field_value != ''
GROUP BY ALL
HAVING 100 * count(*) >= n_total
