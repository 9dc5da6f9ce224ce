-- uses: progress_events
SELECT envelope, sample_guid, item, status, cleaned, run_id, min(written_at) OVER subject AS first_at,
    written_at AS updated_at, count(*) OVER subject AS n_events,
    count(*) FILTER (status = 'failure') OVER subject AS n_failures
FROM progress_events
WHERE envelope != 'other'
WINDOW subject AS (PARTITION BY envelope, sample_guid, item)
QUALIFY row_number() OVER (subject ORDER BY written_at DESC, run_id DESC, line_no DESC) = 1
