WITH RECURSIVE links AS (
    SELECT transaction_id, nullif(transaction_id_cross_reference, 0) AS target FROM current_claims
), chains AS (
    SELECT transaction_id, if(target IS NULL, 'origin', 'missing') AS ending,
           transaction_id AS root_id, 0::BIGINT AS depth
    FROM links
    WHERE target IS NULL OR target NOT IN (SELECT transaction_id FROM links)
    UNION ALL
    SELECT l.transaction_id, ending, root_id, depth + 1
    FROM chains c JOIN links l ON l.target = c.transaction_id
)
SELECT transaction_id, coalesce(ending, 'loop') AS ending, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_size
FROM links LEFT JOIN chains USING (transaction_id)
