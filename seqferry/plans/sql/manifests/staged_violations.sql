-- uses: gate_errors, header_errors, empty_cell_errors, character_errors, keyword_errors, date_errors, place_errors
-- uses: tag_errors, platform_errors, file_name_errors, file_presence_errors, manifest_ingest
WITH counted AS (
    FROM (
        FROM gate_errors UNION ALL FROM header_errors UNION ALL FROM empty_cell_errors
        UNION ALL FROM character_errors UNION ALL FROM keyword_errors UNION ALL FROM date_errors
        UNION ALL FROM place_errors UNION ALL FROM tag_errors UNION ALL FROM platform_errors
        UNION ALL FROM file_name_errors UNION ALL FROM file_presence_errors
    )
    QUALIFY stage = min(stage) OVER (PARTITION BY upload_id)
)
SELECT upload_id,
    row_number() OVER (
        PARTITION BY upload_id
        ORDER BY rule != 'presence',
            NOT (rule = 'characters' AND column_name = 'sample_name'),
            rule NOT IN (
                'missing_column', 'surplus_cells', 'unexpected_column', 'no_file_column', 'region_country', 'layout'
            ),
            rule = 'tags_unknown',
            rule = 'tags_repeated',
            list_position(
                ['batch', 'run_number', 'control', 'collection_date', 'country', 'region', 'district', 'tags', 'host',
                 'specimen_organism', 'primer_scheme', 'instrument_platform'], column_name
            ) NULLS LAST,
            column_name, rule != 'empty', rule, row_no
    )::INTEGER AS position,
    stage, row_no, sample_name, column_name, rule, message
FROM counted LEFT JOIN manifest_ingest USING (upload_id, row_no)
