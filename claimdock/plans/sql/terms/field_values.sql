-- Each field of each sliceable record of the landing files.
SELECT * FROM sliced_fields WHERE layout_id IS NULL AND full_length
