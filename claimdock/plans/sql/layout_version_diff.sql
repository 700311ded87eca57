WITH successions AS (
    SELECT layout_id,
           lag(layout_id) OVER (PARTITION BY feed_name ORDER BY version_no) AS old_layout_id
    FROM (SELECT DISTINCT layout_id, feed_name, version_no FROM valid_fields)
    QUALIFY old_layout_id IS NOT NULL
), newer AS (
    SELECT * FROM successions JOIN valid_fields USING (layout_id)
), older AS (
    SELECT s.*, f.* EXCLUDE (layout_id)
    FROM successions s JOIN valid_fields f ON f.layout_id = s.old_layout_id
)
SELECT layout_id, old_layout_id, sheet, column_name,
       CASE WHEN o.ord IS NULL THEN 'added'
            WHEN n.ord IS NULL THEN 'dropped'
            WHEN o.target_type != n.target_type OR o.digits != n.digits THEN 'retyped'
            WHEN o.width != n.width THEN 'resized'
            WHEN o.start_pos != n.start_pos THEN 'moved' END AS change,
       o.start_pos AS old_start, n.start_pos AS new_start,
       o.width AS old_width, n.width AS new_width,
       o.target_type AS old_type, n.target_type AS new_type
FROM newer n FULL JOIN older o USING (layout_id, old_layout_id, sheet, column_name)
WHERE change IS NOT NULL
