-- uses: progress_events
SELECT run_id, count(*) AS n_lines, count(*) FILTER (envelope = 'other') AS n_other, max(written_at) AS last_at,
    count(*) FILTER (is_last AND envelope = 'decontamination' AND status = 'started') AS n_cleaning,
    count(*) FILTER (is_last AND envelope = 'decontamination' AND status = 'completed') AS n_cleaned,
    count(*) FILTER (is_last AND envelope = 'state') AS n_polled,
    count(*) FILTER (is_last AND envelope = 'downloading' AND status = 'success') AS n_fetched,
    count(*) FILTER (is_last AND envelope = 'downloading' AND status = 'failure') AS n_failed
FROM (
    SELECT *, line_no = max(line_no) OVER (PARTITION BY run_id, envelope, sample_guid, item) AS is_last
    FROM progress_events
)
GROUP BY run_id
