SELECT DISTINCT reply_id, sample_guid, polled_at,
    CASE WHEN http_status < 400 AND json_type(document, '$[0].status') = 'VARCHAR' THEN document ->> '$[0].status'
        WHEN http_status = 401 THEN 'Authorization required'
        WHEN http_status >= 400 AND json_type(document, '$.message') = 'VARCHAR'
            THEN replace(document ->> '$.message', '.', '')
        ELSE 'Unknown' END AS status
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM status_replies)
