-- uses: listed_samples
WITH platforms AS (
    SELECT DISTINCT upload_id, layout, instrument_platform FROM listed_samples WHERE 'instrument_platform' IN header
)
SELECT upload_id, 0 AS row_no, 'instrument_platform' AS column_name, 'mixed' AS rule, 1 AS stage,
    'instrument_platform must be unique' AS message
FROM platforms
GROUP BY upload_id
HAVING count(*) > 1
UNION
SELECT upload_id, 0, 'instrument_platform', 'layout', 2, 'FASTQ file columns and instrument_platform are inconsistent'
FROM platforms
WHERE layout = 'single' AND instrument_platform IS DISTINCT FROM 'Nanopore'
    OR layout = 'paired' AND instrument_platform IS DISTINCT FROM 'Illumina'
