WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY source_file_name) AS n
    FROM (SELECT DISTINCT source_file_name, transaction_id
          FROM claim_details WHERE transaction_id IS NOT NULL)
)
SELECT a.source_file_name AS file_a, b.source_file_name AS file_b, a.n AS n_a, b.n AS n_b,
       count(*) / (a.n + b.n - count(*)) AS similarity
FROM members a JOIN members b USING (transaction_id)
WHERE file_a < file_b
GROUP BY file_a, file_b, n_a, n_b
HAVING 5 * count(*) >= 4 * (n_a + n_b - count(*))
