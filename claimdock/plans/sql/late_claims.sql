WITH firsts AS (
    SELECT date_of_service, (load_date AT TIME ZONE 'UTC')::DATE AS loaded
    FROM claim_details
    WHERE transaction_id IS NOT NULL AND load_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY load_date, record_id) = 1
)
SELECT date_trunc('month', day)::DATE AS service_month,
       date_trunc('month', loaded)::DATE AS load_month,
       count(*) AS n_claims, max(loaded - day)::INTEGER AS max_lag_days,
       (sum(n_claims) OVER (PARTITION BY service_month ORDER BY load_month))::BIGINT AS n_so_far,
       n_so_far / sum(n_claims) OVER (PARTITION BY service_month) AS share_so_far
FROM firsts JOIN calendar ON day_text = date_of_service
GROUP BY service_month, load_month
