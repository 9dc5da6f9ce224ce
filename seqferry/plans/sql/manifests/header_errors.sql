-- uses: manifest_shapes, csv_rows
WITH headers AS (
    SELECT *,
        ['batch', 'run_number', 'sample_name', 'control', 'collection_date', 'country', 'region', 'district', 'tags',
         'host', 'specimen_organism', 'primer_scheme', 'instrument_platform'] AS base,
        CASE layout WHEN 'bam' THEN ['bam'] WHEN 'single' THEN ['fastq'] WHEN 'paired' THEN ['fastq1', 'fastq2']
            ELSE [] END AS files
    FROM manifest_shapes
    WHERE problem IS NULL
)
SELECT upload_id, 0 AS row_no, name AS column_name, 'missing_column' AS rule, 1 AS stage,
    'column ' || name || ' missing from upload CSV' AS message
FROM headers, unnest(base) AS names (name)
WHERE NOT list_contains(header, name)
UNION ALL
SELECT id, row_no, '', 'surplus_cells', 1, 'row has more cells than the header'
FROM csv_rows
WHERE source = 'manifest' AND len(cells) > len(header)
UNION ALL
SELECT DISTINCT upload_id, 0, name, 'unexpected_column', 2, 'unexpected column ' || name || ' found in upload CSV'
FROM headers, unnest(header) AS names (name)
WHERE NOT list_contains(base || files, name)
UNION ALL
SELECT upload_id, 0, '', 'no_file_column', 2, 'no file columns in upload CSV' FROM headers WHERE layout = 'none'
