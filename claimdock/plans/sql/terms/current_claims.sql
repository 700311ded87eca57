SELECT *, count(*) OVER (PARTITION BY transaction_id) AS n_rows
FROM claim_details
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY load_date DESC NULLS LAST, record_id DESC) = 1
