-- uses: manifest_ingest, decontaminate_uploads, server_sample_ids, batch_codes
WITH samples AS (
    SELECT upload_id, row_no, batch_guid, status, state, assigned_run_number,
        json_merge_patch(
            to_json({
                'name': sample_guid, 'run_number': coalesce(assigned_run_number::VARCHAR, '""')::JSON,
                'tags': string_split(tags, ':'), 'control': coalesce(control, ''), 'collection_date': collection_date,
                'country': country, 'region': coalesce(region, ''), 'district': coalesce(district, ''),
                'specimen': specimen_organism, 'host': host, 'instrument': {'platform': instrument_platform},
                'primer_scheme': primer_scheme
            }),
            CASE instrument_platform
                WHEN 'Illumina' THEN to_json({'pe_reads': {
                    'r1_uri': sample_guid || '.reads_1.fastq.gz', 'r1_md5': text_md5[1],
                    'r2_uri': sample_guid || '.reads_2.fastq.gz', 'r2_md5': text_md5[2]
                }})
                ELSE to_json({'se_reads': {'uri': sample_guid || '.reads.fastq.gz', 'md5': text_md5[1]}}) END
        ) AS entry
    FROM server_sample_ids
    JOIN decontaminate_uploads USING (upload_id, row_no)
    JOIN manifest_ingest USING (upload_id, row_no)
)
SELECT upload_id, batch_guid, count(*) AS n_samples,
    to_json({'submission': {'status': 'completed', 'batch': {
        'file_name': batch_guid,
        'uploaded_on': uploaded_on,
        'run_numbers': if(
            count(assigned_run_number) = 0, '[""]'::JSON, to_json(list_sort(list_distinct(list(assigned_run_number))))
        ),
        'samples': list(entry ORDER BY row_no)
    }}})::VARCHAR AS document
FROM samples JOIN batch_codes USING (upload_id)
GROUP BY upload_id, batch_guid, uploaded_on
HAVING bool_and(status = 'completed' AND state = 'assigned')
