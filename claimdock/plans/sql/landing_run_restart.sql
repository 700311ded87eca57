SELECT file_id, status, n_header, n_detail, n_trailer, n_rejected, detail_rec_no_sum
FROM file_counts SEMI JOIN due_files USING (file_id)
