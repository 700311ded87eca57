SELECT file_id, rec_no, header_rec_no, header_number AS processor_number,
       count(*) FILTER (kind = 'header') OVER (PARTITION BY file_id ORDER BY rec_no) AS batch_no,
       count(*) FILTER (kind = 'detail')
           OVER (PARTITION BY file_id, header_rec_no ORDER BY rec_no) AS detail_no
FROM records
QUALIFY kind = 'detail'
