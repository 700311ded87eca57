SELECT product_service_id, date_trunc('month', day)::DATE AS service_month, count(*) AS n_claims,
       count(DISTINCT nullif(patient_id, '')) AS n_patients,
       sum(quantity_dispensed::DOUBLE) FILTER (isfinite(quantity_dispensed)) AS quantity
FROM current_claims c LEFT JOIN calendar ON day_text = date_of_service
WHERE transaction_status IN ('P', 'A')
  AND NOT EXISTS (SELECT * FROM current_claims other
                  WHERE other.transaction_id != c.transaction_id
                    AND nullif(other.transaction_id_cross_reference, 0) = c.transaction_id)
GROUP BY ALL
