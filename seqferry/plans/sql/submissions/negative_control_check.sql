-- uses: decontaminate_uploads, manifest_ingest
WITH samples AS (
    SELECT upload_id, row_no, reads_kept, control, run_number
    FROM decontaminate_uploads JOIN manifest_ingest USING (upload_id, row_no)
)
SELECT own.upload_id, own.row_no, own.reads_kept, count(peer.row_no) AS n_peers,
    median(peer.reads_kept)::DOUBLE AS peer_median, own.reads_kept / nullif(peer_median, 0) AS ratio
FROM samples AS own
LEFT JOIN samples AS peer
    ON peer.upload_id = own.upload_id AND peer.run_number IS NOT DISTINCT FROM own.run_number AND peer.control IS NULL
WHERE own.control = 'negative'
GROUP BY own.upload_id, own.row_no, own.reads_kept
