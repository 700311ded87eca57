-- The records of the decodable landing files.
SELECT * EXCLUDE (layout_id) FROM linked_records WHERE layout_id IS NULL
