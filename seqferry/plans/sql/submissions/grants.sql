-- Each upload's latest grant of ids.
SELECT upload_id, document ->> '$.batch.guid' AS batch_guid, json_extract(document, '$.batch.samples[*]') AS entries
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM submit_calls)
WHERE kind = 'ids' AND http_status < 400 AND json_type(document, '$.batch.guid') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY called_at DESC, call_id DESC) = 1
