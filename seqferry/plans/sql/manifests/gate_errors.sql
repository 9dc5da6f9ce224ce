-- uses: manifest_shapes, manifest_ingest
WITH names AS (
    SELECT upload_id, count(sample_name) < count(*) AS has_empty, count(DISTINCT sample_name) < count(*) AS has_repeat
    FROM manifest_ingest
    GROUP BY ALL
), gated AS (
    SELECT upload_id,
        CASE WHEN problem = 'upload CSV does not exist' THEN ['missing_file', problem]
            WHEN problem IS NOT NULL THEN ['not_utf8', problem]
            WHEN n_rows = 0 THEN ['no_samples', 'no samples in upload CSV']
            WHEN list_has_all(
                header, ['name', 'specimenOrganism', 'collectionDate', 'submissionDescription', 'instrument_model']
            ) THEN ['old_format', 'upload CSV in old format; please provide in new format']
            WHEN 'sample_name' NOT IN header THEN ['no_name_column', 'no sample_name column in upload CSV']
            WHEN has_empty THEN ['empty_name', 'sample_name cannot be empty']
            WHEN has_repeat THEN ['repeated_name', 'sample_name must be unique'] END AS found
    FROM manifest_shapes LEFT JOIN names USING (upload_id)
)
SELECT gated.upload_id, coalesce(row_no, 0) AS row_no, '' AS column_name, found[1] AS rule, 0 AS stage,
    found[2] AS message
FROM gated
LEFT JOIN manifest_ingest AS unnamed
    ON unnamed.upload_id = gated.upload_id AND found[1] = 'empty_name' AND sample_name IS NULL
WHERE found IS NOT NULL
