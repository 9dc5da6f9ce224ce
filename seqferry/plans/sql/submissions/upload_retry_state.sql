WITH rounds AS (
    SELECT upload_id, sample_guid, round_no, count(*) AS n_calls, count(*) FILTER (http_status < 400) AS n_ok,
        list(mate) FILTER (http_status < 400) AS arrived
    FROM (SELECT DISTINCT * FROM submit_calls)
    WHERE kind = 'file' AND sample_guid IS NOT NULL AND round_no IN (1, 2, 3)
    GROUP BY ALL
), samples AS (
    SELECT upload_id, sample_guid,
        min(round_no) FILTER (list_contains(arrived, 0) OR list_has_all(arrived, [1, 2])) AS done_round,
        max(round_no) AS last_round, sum(n_calls)::BIGINT AS n_calls, sum(rounds.n_calls - n_ok)::BIGINT AS n_failed
    FROM rounds
    GROUP BY ALL
)
SELECT upload_id, sample_guid,
    CASE WHEN done_round IS NOT NULL THEN 'done' WHEN last_round = 3 THEN 'exhausted' ELSE 'retry' END AS state,
    done_round, last_round, n_calls, n_failed
FROM samples
