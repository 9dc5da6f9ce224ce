-- uses: check_sample_status, accepted_requests, delivery_plan
WITH served AS (
    SELECT sample_guid, file_type, coalesce(octet_length(content), 0) AS size
    FROM output_replies
    WHERE http_status < 400
    QUALIFY row_number() OVER (PARTITION BY sample_guid, file_type ORDER BY fetched_at DESC, fetch_id DESC) = 1
), fetches AS (
    SELECT mapping_id, row_no, file_type, file_name, size, action != 'wait' AND size IS NOT NULL AS arrived
    FROM delivery_plan LEFT JOIN served USING (sample_guid, file_type)
)
SELECT mapping_id, row_no, sample_guid, status,
    bool_or(arrived) FILTER (file_type = 'fasta') AS fasta_downloaded,
    bool_or(arrived) FILTER (file_type = 'json') AS json_downloaded,
    bool_or(arrived) FILTER (file_type = 'bam') AS bam_downloaded,
    bool_or(arrived) FILTER (file_type = 'vcf') AS vcf_downloaded,
    coalesce(list(file_name ORDER BY list_position(['fasta', 'json', 'bam', 'vcf'], file_type)) FILTER (arrived), [])
        AS files,
    sum(if(arrived, size, 0))::BIGINT AS n_bytes
FROM check_sample_status
JOIN accepted_requests USING (mapping_id)
LEFT JOIN fetches USING (mapping_id, row_no)
GROUP BY mapping_id, row_no, sample_guid, status
