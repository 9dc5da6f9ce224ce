-- uses: decode_status
SELECT sample_guid, last(status ORDER BY polled_at, reply_id) AS status, max(polled_at) AS polled_at,
    last(status ORDER BY polled_at, reply_id) FILTER (is_state) AS known_status,
    max(polled_at) FILTER (is_state) AS known_at, count(*) AS n_replies
FROM (SELECT *, status IN ('Uploaded', 'Unreleased', 'Released', 'Error') AS is_state FROM decode_status)
GROUP BY sample_guid
