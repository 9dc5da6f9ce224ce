-- uses: stream_latest_status
SELECT sample_guid, status, polled_at, count(DISTINCT fetch_id) AS n_failed, max(fetched_at) AS last_failed_at
FROM stream_latest_status LEFT JOIN (FROM output_replies WHERE file_type = 'fasta') USING (sample_guid)
WHERE ready
GROUP BY sample_guid, status, polled_at
HAVING count(*) FILTER (http_status < 400) = 0
