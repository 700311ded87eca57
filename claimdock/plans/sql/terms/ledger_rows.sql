SELECT *,
       coalesce(lower(rtrim(is_processed, ' ')), 'no') = 'no' AS pending,
       coalesce(lower(rtrim(is_processed, ' ')), 'no') = 'yes' AS done
FROM file_ledger
