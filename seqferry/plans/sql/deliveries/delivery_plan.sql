-- uses: check_sample_status, accepted_requests
WITH planned AS (
    SELECT mapping_id, row_no, file_type, sample_guid,
        CASE WHEN sample_guid IS NOT NULL THEN
            if(use_local_names AND local_sample_name IS NOT NULL, local_sample_name, sample_guid)
                || if(file_type = 'fasta', '.fasta.gz', '.' || file_type) END AS file_name,
        CASE WHEN EXISTS (
                FROM output_replies AS reply
                WHERE reply.sample_guid = wanted.sample_guid AND reply.file_type = wanted.file_type
                    AND http_status < 400 AND fetched_at < requested_at
            ) THEN 'done'
            WHEN ready THEN 'fetch'
            ELSE 'wait' END AS action
    FROM (
        SELECT *, unnest(types) AS file_type FROM check_sample_status JOIN accepted_requests USING (mapping_id)
    ) AS wanted
)
SELECT *, count(DISTINCT sample_guid) OVER (PARTITION BY mapping_id, file_name) > 1 AS name_clash FROM planned
