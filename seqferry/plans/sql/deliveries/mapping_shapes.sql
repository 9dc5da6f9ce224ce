-- uses: csv_files
SELECT id AS mapping_id,
    CASE WHEN is_missing THEN 'missing'
        WHEN NOT is_readable THEN 'not_utf8'
        WHEN len(records[1]) = 6 AND list_has_all(
            records[1],
            ['local_batch', 'local_run_number', 'local_sample_name',
             'assigned_batch', 'assigned_run_number', 'assigned_sample_name']
        ) THEN 'wide'
        WHEN records[1] = ['assigned_sample_name'] THEN 'narrow'
        WHEN len(records[1]) IN (1, 6) THEN 'bad_header'
        ELSE 'bad_column_count' END AS shape,
    CASE WHEN is_readable THEN coalesce(len(records[1]), 0)::INTEGER END AS n_columns,
    len(records[2:]) AS n_rows
FROM csv_files
WHERE source = 'mapping'
