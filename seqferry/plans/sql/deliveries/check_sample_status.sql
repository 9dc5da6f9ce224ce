-- uses: mapping_ingest, latest_status
SELECT mapping_id, row_no, local_sample_name, assigned_sample_name AS sample_guid,
    coalesce(status, 'Unknown') AS status, polled_at,
    coalesce(status IN ('Unreleased', 'Released', 'Error'), false) AS ready
FROM mapping_ingest LEFT JOIN latest_status ON latest_status.sample_guid = assigned_sample_name
