SELECT ledger_id, status, event_ts, update_id,
       count(*) OVER of_row AS n_updates,
       count(*) FILTER (status = 'failed') OVER of_row AS n_failures
FROM (SELECT DISTINCT * FROM status_updates)
WINDOW of_row AS (PARTITION BY ledger_id)
QUALIFY row_number() OVER (of_row ORDER BY event_ts DESC NULLS LAST, update_id DESC) = 1
