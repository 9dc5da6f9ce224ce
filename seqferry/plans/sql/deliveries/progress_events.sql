WITH parsed AS (
    SELECT DISTINCT run_id, line_no, written_at, CASE WHEN json_valid(line) THEN line END::JSON AS document
    FROM progress_lines
), events AS (
    SELECT run_id, line_no, envelope, payload ->> 'sample' AS sample_guid, payload ->> 'status' AS status,
        CASE WHEN envelope = 'decontamination' AND json_type(payload, '$.file') = 'VARCHAR' THEN payload ->> 'file'
            WHEN envelope = 'downloading' AND json_type(payload, '$.file_type') = 'VARCHAR' THEN payload ->> 'file_type'
            ELSE '' END AS item,
        CASE WHEN json_type(payload, '$.cleaned') = 'VARCHAR' THEN payload ->> 'cleaned' END AS cleaned
    FROM (SELECT *, json_keys(document)[1] AS envelope, json_extract(document, '$.*')[1] AS payload FROM parsed)
    WHERE len(json_keys(document)) = 1 AND envelope IN ('decontamination', 'state', 'downloading')
        AND json_type(payload, '$.sample') = 'VARCHAR' AND json_type(payload, '$.status') = 'VARCHAR'
)
SELECT run_id, line_no, written_at, coalesce(envelope, 'other') AS envelope, sample_guid, status, item, cleaned
FROM parsed LEFT JOIN events USING (run_id, line_no)
