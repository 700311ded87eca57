WITH slots AS (
    SELECT record_id, name[:-3] AS group_name, name[-1]::INTEGER AS slot, code
    FROM (UNPIVOT (SELECT record_id, COLUMNS('_code_(qualifier_)?[0-9]$') FROM claim_details)
          ON COLUMNS(* EXCLUDE (record_id)) INTO NAME name VALUE code)
)
SELECT s.*, q.code AS qualifier
FROM slots s
LEFT JOIN slots q
    ON q.record_id = s.record_id AND q.slot = s.slot AND q.group_name = s.group_name || '_qualifier'
WHERE s.code != '' AND s.group_name LIKE '%code'
