WITH RECURSIVE links AS (
    SELECT DISTINCT a.source_file_name AS file_a, b.source_file_name AS file_b
    FROM claim_details a JOIN claim_details b USING (transaction_id)
), reached AS (
    SELECT DISTINCT source_file_name, source_file_name AS other FROM claim_details
    UNION
    SELECT source_file_name, file_b FROM reached JOIN links ON file_a = other
), members AS (
    SELECT source_file_name, min(other) AS group_name, count(*) AS n_files FROM reached GROUP BY ALL
)
SELECT *
FROM members
JOIN (SELECT group_name, count(DISTINCT transaction_id) AS n_transactions
      FROM members JOIN claim_details USING (source_file_name) GROUP BY ALL) USING (group_name)
