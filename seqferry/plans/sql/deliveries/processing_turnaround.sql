-- uses: upload_retry_state, closing_calls, decode_status
WITH waits AS (
    SELECT marked_at::DATE AS mark_day,
        (
            SELECT (epoch_us(min(polled_at)) - epoch_us(marked_at)) // 1000000
            FROM decode_status AS reply
            WHERE reply.sample_guid = sent.sample_guid AND polled_at >= marked_at
                AND status IN ('Unreleased', 'Released', 'Error')
        ) AS wait
    FROM upload_retry_state AS sent JOIN closing_calls USING (upload_id)
    WHERE state = 'done' AND marked_at IS NOT NULL
)
SELECT mark_day, n_samples, n_ready, sorted[(n_ready + 1) // 2] AS median_s, sorted[(9 * n_ready + 9) // 10] AS p90_s,
    sorted[n_ready] AS max_s
FROM (
    SELECT mark_day, count(*) AS n_samples, count(wait) AS n_ready, list(wait ORDER BY wait NULLS LAST) AS sorted
    FROM waits
    GROUP BY mark_day
)
