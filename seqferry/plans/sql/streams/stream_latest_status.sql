-- uses: decode_status
SELECT sample_guid, reply_id, polled_at, status, status IN ('Unreleased', 'Released', 'Error') AS ready
FROM decode_status
QUALIFY row_number() OVER (PARTITION BY sample_guid ORDER BY polled_at DESC, reply_id DESC) = 1
