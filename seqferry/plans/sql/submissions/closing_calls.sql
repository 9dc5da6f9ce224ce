-- For every upload in the call log, when its metadata and its completion mark were first accepted.
SELECT upload_id,
    min(called_at) FILTER (kind = 'metadata' AND http_status < 400) AS described_at,
    min(called_at) FILTER (kind = 'mark' AND http_status < 400) AS marked_at
FROM submit_calls
GROUP BY upload_id
