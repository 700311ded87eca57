SELECT file_id, rec_no, kind,
       upper(kind[1]) || kind[2:] || '_' || replace(file_name, '.txt', '2024_07_01_0230') || '.txt'
           AS part_file,
       full_record AS record
FROM records JOIN landing_files USING (file_id)
WHERE NOT failed AND kind != 'unknown'
