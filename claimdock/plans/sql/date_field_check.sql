SELECT processor_number, field,
       count(*) FILTER (coalesce(text, '') = '') AS n_blank,
       count(day) AS n_valid,
       count(*) - n_blank - n_valid AS n_invalid,
       min(day) AS min_date, max(day) AS max_date
FROM (SELECT processor_number, field, text
      FROM claim_details UNPIVOT INCLUDE NULLS (text FOR field IN (
          date_prescription_written, direct_claim_payment_release_date, claim_received_date,
          adjudication_date, date_of_service, invoice_date, cardholder_date_of_birth,
          patient_date_of_birth, original_claim_received_date, check_date)))
LEFT JOIN calendar ON day_text = text
GROUP BY processor_number, field
