-- uses: csv_rows, mapping_shapes
SELECT mapping_id, row_no, shape,
    cells[list_position(header, 'local_batch')] AS local_batch,
    cells[list_position(header, 'local_run_number')] AS local_run_number,
    cells[list_position(header, 'local_sample_name')] AS local_sample_name,
    cells[list_position(header, 'assigned_batch')] AS assigned_batch,
    cells[list_position(header, 'assigned_run_number')] AS assigned_run_number,
    cells[list_position(header, 'assigned_sample_name')] AS assigned_sample_name
FROM csv_rows JOIN mapping_shapes ON source = 'mapping' AND id = mapping_id
WHERE shape IN ('wide', 'narrow')
