-- One row per sample and distinct column of its header.
-- uses: csv_rows, manifest_shapes
SELECT upload_id, row_no, column_name, cells[list_position(csv_rows.header, column_name)] AS cell,
    CASE layout WHEN 'bam' THEN column_name = 'bam'
        WHEN 'single' THEN column_name = 'fastq'
        WHEN 'paired' THEN column_name IN ('fastq1', 'fastq2')
        ELSE false END AS names_file
FROM csv_rows
JOIN manifest_shapes ON source = 'manifest' AND id = upload_id,
    unnest(list_distinct(csv_rows.header)) AS names (column_name)
