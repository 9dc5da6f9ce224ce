-- uses: manifest_cells
SELECT upload_id, row_no, column_name, 'empty' AS rule, 1 AS stage, column_name || ' cannot be empty' AS message
FROM manifest_cells
WHERE cell IS NULL AND column_name IN (
    'batch', 'collection_date', 'country', 'tags', 'host', 'specimen_organism', 'primer_scheme', 'instrument_platform'
)
