-- uses: decode_status
WITH marked AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY sample_guid ORDER BY polled_at, reply_id) AS opens
    FROM decode_status
    WHERE status IN ('Uploaded', 'Unreleased', 'Released', 'Error')
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sample_guid ORDER BY polled_at, reply_id)::INTEGER AS period_no
    FROM marked
)
SELECT sample_guid, period_no, status, min(polled_at) AS valid_from, max(polled_at) AS last_seen_at,
    lead(min(polled_at)) OVER (PARTITION BY sample_guid ORDER BY period_no) AS valid_to, count(*) AS n_replies
FROM numbered
GROUP BY sample_guid, period_no, status
