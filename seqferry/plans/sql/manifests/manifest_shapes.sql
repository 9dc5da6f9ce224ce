-- uses: csv_files
SELECT id AS upload_id,
    CASE WHEN is_missing THEN 'upload CSV does not exist' WHEN NOT is_readable THEN 'upload CSV is not UTF-8' END
        AS problem,
    CASE WHEN is_readable THEN coalesce(records[1], []) END AS header,
    CASE WHEN 'bam' IN header THEN 'bam'
        WHEN 'fastq' IN header THEN 'single'
        WHEN 'fastq1' IN header AND 'fastq2' IN header THEN 'paired'
        WHEN is_readable THEN 'none' END AS layout,
    len(records[2:]) AS n_rows,
    len([cells FOR cells IN records IF len(cells) < len(records[1])]) AS n_short,
    len([cells FOR cells IN records IF len(cells) > len(records[1])]) AS n_long
FROM csv_files
WHERE source = 'manifest'
