SELECT *,
       EXISTS (SELECT * FROM file_ledger l
               WHERE l.file_path = r.file_path AND l.file_date IS NOT NULL) AS seen_before
FROM registrations r
